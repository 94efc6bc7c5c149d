"""Turn raw documents into a filtered, deduplicated, decontaminated and mixed stream of token ids.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. Its output is written to
Parquet and read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All
stages but the last return complete input rows, including any extra columns. Texts are never truncated, and every
stage accepts an empty table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.llm import corpus, token_shards
from tallymap.llm.decontamination import drop_contaminated
from tallymap.llm.jobs import END_ID, PIECES, TOKENIZER
from tallymap.llm.language import fit_language_models, has_letter, read_vocabulary
from tallymap.llm.mixing import compute_capped_weights, select_in_mixture_order
from tallymap.llm.simhash import drop_near_duplicates
from tallymap.llm.staging import StagedTable
from tallymap.operators.batches import prefer_small_batches
from tallymap.operators.scratch import output_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose best language score is below ``MIN_LANGUAGE_SCORE``.

    The language models are fitted on the documents' own ``lang`` labels. With no labels, only the letter check applies.
    Null and empty texts are dropped. Null ids, labels and sources are allowed. Duplicates are kept or dropped together.
    """
    prefer_small_batches(spark)
    models = fit_language_models(docs, read_vocabulary(corpus.tokenizer_file(PIECES)))
    if not models.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(models.identify(F.col("text"))["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are kept once. Null and empty texts form one group. A null id is kept only if its group has no other.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's benchmark.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, corpus.table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their target weight, and sort the remaining documents into mixture order.

    Null is treated as a separate source, text is ignored, and each duplicate row counts as a document.
    """
    return select_in_mixture_order(docs, compute_capped_weights(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as token ids in input order, and read back each document's location in the stream.

    A null or empty text is written as just the end token. Every row is written, even if its id is null or duplicated.
    """
    prefer_small_batches(spark)
    folder = output_folder(spark, target)
    token_shards.write_stream(
        docs,
        folder,
        corpus.tokenizer_file(TOKENIZER),
        END_ID,
        _input_order_columns(docs),
    )
    return token_shards.read_checksums(spark, folder)


def _input_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort keys: file name order for stored tables (Spark reads largest files first), else partition order."""
    file_name = F.input_file_name()
    row_id = F.monotonically_increasing_id()
    try:
        docs.select(file_name)
    except AnalysisException:
        return [row_id]
    return [F.length(file_name), file_name, F.input_file_block_start(), row_id]


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", interleave_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the data folder's documents, writing the token stream to ``target`` or a scratch folder."""
    *filter_stages, (_, write_stage) = STAGES
    docs = corpus.table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in filter_stages:
        staged_table = StagedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    doc_locations = write_stage(spark, docs, sf_dir, target)
    previous_table.discard()
    return doc_locations
