"""Jobs that run each corpus operator on a full input table with production settings and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.text import null_to_empty
from tallymap.llm import balanced_shards, corpus, token_shards
from tallymap.llm.alignment import align_tokens, score_links
from tallymap.llm.decontamination import flag_contaminated
from tallymap.llm.embeddings import find_embedding_components
from tallymap.llm.language import fit_language_models, read_vocabulary
from tallymap.llm.main_text import extract_main_text
from tallymap.llm.mixing import mix_sources, compute_quality_weights
from tallymap.llm.passages import remove_recurring_passages
from tallymap.llm.pitman_yor import score_documents
from tallymap.llm.prefix_trie import build_trie, summarize_nodes
from tallymap.llm.secret_scan import ENTROPY, PATTERNS, scan_secrets
from tallymap.llm.simhash import simhash_components
from tallymap.operators.scratch import output_folder

TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"


def encode_token_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents in id order as compressed token ids, and read back each one's location and checksum."""
    output_dir = output_folder(spark, target)
    tokenizer_path = corpus.tokenizer_file(TOKENIZER, tokenizer_dir)
    token_shards.write_stream(
        corpus.table(spark, data_dir, "documents"), output_dir, tokenizer_path, END_ID
    )
    return token_shards.read_checksums(spark, output_dir)


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = corpus.table(spark, data_dir, "documents")
    held_out = corpus.fold(4).eqNullSafe(2)
    models = fit_language_models(
        docs.where(~held_out),
        read_vocabulary(corpus.tokenizer_file(PIECES, tokenizer_dir)),
    )
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        models.identify(F.col("text")).alias("guess"),
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and return a hash of each document's remaining text."""
    cleaned = remove_recurring_passages(corpus.table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a tenth of the documents from training."""
    held_out = corpus.fold(10).eqNullSafe(0)
    scores = score_documents(corpus.table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(corpus.table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the location of the closest match."""
    return flag_contaminated(
        corpus.table(spark, data_dir, "documents"),
        corpus.table(spark, data_dir, "benchmark"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and keep one representative per cluster."""
    return find_embedding_components(corpus.table(spark, data_dir, "embeddings"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(corpus.table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def schedule_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document its position, if any, in a mixture that weights sources by capped size and quality."""
    docs = corpus.table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(
        docs, compute_quality_weights(docs, corpus.table(spark, data_dir, "labels"))
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list likely credential spans in each document, with a hash of those matching known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(corpus.table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, known_kinds),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(ENTROPY),
    )


def write_balanced_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to eight byte-balanced shards, co-locating duplicates, and read back their locations."""
    sharded = balanced_shards.write_shards(
        corpus.table(spark, data_dir, "documents"), output_folder(spark, target)
    )
    return sharded.select(
        "doc_id",
        balanced_shards.text_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only purely id-based sharding can predict a document's shard after one more shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by frequency."""
    tokenizer_paths = (
        corpus.tokenizer_file(name, tokenizer_dir) for name in (BYTE_PAIRS, PIECES)
    )
    aligned = align_tokens(corpus.table(spark, data_dir, "documents"), *tokenizer_paths)
    count_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "id_pairs",
    }
    sizes = (
        F.size(column).cast("bigint").alias(name)
        for name, column in count_columns.items()
    )
    digest = (
        F.when(F.col("listing") == "", "")
        .otherwise(F.sha2("listing", 256))
        .alias("groups_sha256")
    )
    scored = score_links(aligned.select("doc_id", *sizes, digest, "id_pairs"))
    return scored.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def merge_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trie of conversation turns and report the savings from prefix sharing at each node."""
    return summarize_nodes(build_trie(corpus.table(spark, data_dir, "conversations")))
