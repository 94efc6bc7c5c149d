"""Detect benchmark contamination in documents using SimHash over item-sized windows. Runs entirely in the JVM.

Texts are tokenized into lowercase alphanumeric words and compared by word shingles. Shingles are weighted by inverse
document frequency (IDF) across items, and each word takes the maximum weight of the shingles that cover it. The
*similarity* of a window to an item is the window's total word weight from shared shingles, divided by the item's total
weight. An edited word therefore costs about one word rather than all five shingles that cover it, and truncation has
the same effect at either end.

A *hit* is an occurrence of a benchmark shingle in a document. Each hit starts one window per distinct length of the
items containing that shingle; advancing a window to its first shared shingle never lowers its similarity. A window's
SimHash is computed from the IDF-weighted words of its hits. Multi-index hashing (Norouzi et al., 2012) retrieves every
item fingerprint within the Hamming radius, and these candidates are verified by exact similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.staging import StagedTable, Workspace
from tallymap.operators.joins import equi_join, lookup_join

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_CHUNK_KEYS = ("owner", "origin")
_WINDOW_KEYS = (*_CHUNK_KEYS, "start", "length")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and index settings for leak detection.

    A verbatim match has the same fingerprint as the item. At a similarity of 0.8 the fingerprints differ in 9 or 10 of
    64 bits, plus or minus 3, and ``radius`` is sized accordingly. Fingerprints within the radius have at least one
    block that differs in at most ``radius // n_blocks`` bits, and all such block variants are indexed.

    The index has one shard per ``shard_items`` items, and a window probes only the shards that contain its first
    shingle. This finds the same leaks while keeping false candidates per window from growing with the benchmark.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    n_blocks: int = 5
    shard_items: int = 256


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window per matching document and item as ``(doc_id, item_id, similarity, start, end)``.

    ``start`` and ``end`` are the zero-based, end-exclusive word offsets of the shared span; ties go to the earliest
    window. A shingle counts at most as many times as it occurs in the item, and similarity is capped at 1. An item
    shorter than a shingle is treated as a single shingle, and texts without words never match. Texts are never
    truncated. Duplicate rows count once, null ids are preserved, and other columns are ignored. The result is empty
    if either input is empty.
    """
    with Workspace() as workspace:
        index = _BenchmarkIndex(benchmark, config, workspace)
        shingles = _extract_shingles(docs, "doc_id", F.lit(index.widths), config).drop(
            "length"
        )
        hits = workspace.store(
            lookup_join(shingles, index.weights, ["shingle"]).distinct()
        )
        candidates = _match_within_radius(
            _fingerprint_windows(hits, index, config), index, config
        )
        similarity = F.least(F.col("shared") / F.col("item_weight"), F.lit(1.0)).alias(
            "similarity"
        )
        best_match = F.min(
            F.struct((-F.col("shared")).alias("loss"), similarity, "start", "end")
        ).alias("best")
        verified = _compute_shared_weights(candidates, hits, index).where(
            similarity >= config.min_similarity
        )
        leaks = verified.groupBy(
            F.col("owner.id").alias("doc_id"), F.col("item.id").alias("item_id")
        ).agg(best_match)
        return StagedTable(
            leaks.select(
                "doc_id", "item_id", "best.similarity", "best.start", "best.end"
            )
        ).rows


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, the number of matched items and the closest match for each row of ``docs``."""
    closest = F.min(
        F.struct(
            (-F.col("similarity")).alias("loss"),
            "item_id",
            "similarity",
            "start",
            "end",
        )
    )
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("doc_id")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), closest.dropFields("loss").alias("closest")
    )
    return equi_join(
        docs.select("doc_id"), summary, ["doc_id"], "left", null_safe=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is contaminated, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return lookup_join(docs, contaminated_ids, ["doc_id"], "left_anti", null_safe=True)


class _SimHashCounters:
    """The 64 weighted SimHash counters, bit-packed into longs that can be added and subtracted without unpacking."""

    def __init__(self, max_weight: int):
        self.n_longs = next(
            bits for bits in (16, 32, 64) if max_weight < 2 ** (bits - 2)
        )
        self._ones = F.lit(
            sum(1 << shift for shift in range(0, 64, self.n_longs))
        ).cast("bigint")

    def cast(self, feature_col: str, weight: Column) -> list[Column]:
        shifts = reversed(range(self.n_longs))
        return [
            weight * F.shiftright(F.xxhash64(feature_col), shift).bitwiseAND(self._ones)
            for shift in shifts
        ]

    def fingerprint(self, sums: Column, total_weight: Column) -> Column:
        """Return a fingerprint with a bit set for each counter in the array ``sums`` above half of ``total_weight``.

        Adding a bias makes exactly those counters carry into their second-highest bit. This uses ``F.aggregate``
        because the unrolled expression generates a method too large for the JVM to compile.
        """
        bias = (
            2 ** (self.n_longs - 2) - 1 - F.shiftright(total_weight, 1)
        ) * self._ones

        def add_bits(acc: Column, counters: Column) -> Column:
            carries = F.shiftright(counters + bias, self.n_longs - 2).bitwiseAND(
                self._ones
            )
            return F.shiftleft(acc, 1).bitwiseOR(carries)

        return F.aggregate(sums, F.lit(0).cast("bigint"), add_bits)


class _BenchmarkIndex:
    """Lookup tables built from a benchmark.

    - ``weights(shingle, weight)``: the IDF weight of each shingle.
    - ``voices(word, voice)``: the SimHash weight of each word.
    - ``prints(item, length, shard, item_weight, item_fingerprint)``: the fingerprint of each item.
    - ``terms``: ``prints`` joined with each ``shingle`` of the item and its ``count``.
    """

    def __init__(self, benchmark: DataFrame, config: MatchConfig, workspace: Workspace):
        texts = benchmark.select("item_id", "text").distinct()
        item_widths = F.array(F.least(F.size("words"), F.lit(config.shingle_words)))
        shingles = workspace.stage(
            _extract_shingles(texts, "item_id", item_widths, config).withColumnRenamed(
                "owner", "item"
            ),
            longest=F.max("length"),
            widths=F.collect_set("item.width"),
        )
        n_items = texts.count()
        self.longest = shingles.measures["longest"] or 1
        self.widths = sorted(shingles.measures["widths"]) or [config.shingle_words]
        self.votes = _SimHashCounters(2 * self.longest * (n_items + 1).bit_length())

        idf = F.length(
            F.bin(F.floor((n_items + 1) / (F.count_distinct("item") + 1)))
        ).cast("bigint")
        self.weights = shingles.rows.groupBy("shingle").agg(idf.alias("weight"))
        words = workspace.store(
            _extract_weighted_words(
                lookup_join(shingles.rows, self.weights, ["shingle"]),
                ["item", "length"],
            )
        )
        self.voices = words.groupBy("word").agg(idf.alias("voice"))
        sums = F.array(*map(F.sum, self.votes.cast("word", F.col("voice"))))
        shard = F.pmod(
            F.xxhash64("item"), F.lit(n_items // config.shard_items + 1)
        ).alias("shard")
        words_by_item = lookup_join(words, self.voices, ["word"]).groupBy(
            "item", "length", shard
        )
        fingerprint = self.votes.fingerprint(sums, F.sum("voice")).alias(
            "item_fingerprint"
        )
        self.prints = workspace.store(
            words_by_item.agg(F.sum("weight").alias("item_weight"), fingerprint)
        )
        shingle_counts = shingles.rows.groupBy("item", "shingle").count()
        self.terms = workspace.store(
            shingle_counts.join(self.prints.hint("merge"), "item")
        )


def _evaluate_once(*columns: Column) -> Column:
    """Wrap ``columns`` in a generator so Spark does not recompute them for each reference after an explode."""
    return F.inline(F.array(F.struct(*columns)))


def _extract_shingles(
    df: DataFrame, id_col: str, widths: Column, config: MatchConfig
) -> DataFrame:
    """Return ``(owner, length, position, shingle)`` for each of ``widths``; ``length`` is the text's word count."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")
    texts = df.select(
        _evaluate_once(
            F.col(id_col).alias("id"), F.xxhash64("text").alias("version"), words
        )
    )
    width = F.col("width")
    n_shingles = F.size("words") - width + 1
    positions = F.explode(
        F.when((width > 0) & (n_shingles > 0), F.sequence(F.lit(0), n_shingles - 1))
    )
    exploded = texts.withColumn("width", F.explode(widths)).withColumn(
        "position", positions
    )
    tokens = (
        F.when(width > n, F.get("words", F.col("position") + n))
        for n in range(config.shingle_words)
    )
    owner = F.struct("id", "version", "width").alias("owner")
    return exploded.select(
        owner,
        F.size("words").alias("length"),
        "position",
        F.concat_ws(" ", *tokens).alias("shingle"),
    )


def _extract_weighted_words(shingles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode ``shingles`` into words, keeping the maximum ``weight`` per ``key_cols``, ``position`` and ``word``."""
    words = shingles.select(
        "*", F.posexplode(F.split("shingle", " ")).alias("offset", "word")
    )
    position = (F.col("position") + F.col("offset")).alias("position")
    return words.groupBy(*key_cols, position, "word").agg(
        F.max("weight").alias("weight")
    )


def _chunk_origin(chunk_size: int) -> Column:
    return F.col("position") - F.col("position") % chunk_size


def _explode_to_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each row to every chunk whose windows may cover it.

    A chunk holds the windows that start within ``chunk_size`` positions of its ``origin``, so its size is bounded
    regardless of document length.
    """
    origin = _chunk_origin(chunk_size)
    return df.withColumn(
        "origin", F.explode(F.array(origin, origin - chunk_size))
    ).where(F.col("origin") >= 0)


def _repartition_by_chunk(df: DataFrame) -> DataFrame:
    """Repartition by chunk, with a fixed count to prevent AQE coalescing: hits are few but expensive to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_CHUNK_KEYS
    )


def _fingerprint_windows(
    hits: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return the first ``shingle``, ``window_weight`` and ``fingerprint`` of each window with enough weight to match.

    Window boundaries are sorted together with the words of their chunk, so a window's totals are the difference
    between the running sums at its end and start.
    """
    item_lengths = index.terms.groupBy("shingle", "length").agg(
        F.min("item_weight").alias("lightest")
    )
    start = F.col("position")
    boundaries = lookup_join(hits, item_lengths, ["shingle"]).select(
        "owner",
        _chunk_origin(index.longest).alias("origin"),
        F.struct(start.alias("start"), "length", "shingle", "lightest").alias("window"),
        F.stack(F.lit(2), start, F.lit(-1), start + F.col("length"), F.lit(1)).alias(
            "position", "sign"
        ),
    )
    words = _explode_to_chunks(
        lookup_join(_extract_weighted_words(hits, ["owner"]), index.voices, ["word"]),
        index.longest,
    )
    window_spec = (
        Window.partitionBy(*_CHUNK_KEYS)
        .orderBy("position", "word")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value_cols = [
        F.col("weight"),
        F.col("voice"),
        *index.votes.cast("word", F.col("voice")),
    ]
    running_sums = {
        f"sum_{n}": F.sum(value_col).over(window_spec)
        for n, value_col in enumerate(value_cols)
    }
    # The sums are never null. Making them non-nullable avoids a join null check that would recompute the fingerprint.
    weight, simhash_weight, *sums = (
        F.zeroifnull(F.sum(F.col("sign") * F.col(name))) for name in running_sums
    )
    fingerprint = F.zeroifnull(index.votes.fingerprint(F.array(*sums), simhash_weight))
    return (
        _repartition_by_chunk(words.unionByName(boundaries, allowMissingColumns=True))
        .withColumns(running_sums)
        .where(F.isnotnull("sign"))
        .groupBy(*_CHUNK_KEYS, "window")
        .agg(weight.alias("window_weight"), fingerprint.alias("fingerprint"))
        .where(
            F.col("window_weight") / F.col("window.lightest") >= config.min_similarity
        )
        .select(*_CHUNK_KEYS, "window.*", "window_weight", "fingerprint")
    )


def _match_within_radius(
    windows: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return the distinct window-item pairs that match on length and shard and are within the Hamming radius."""
    blocks = list(
        pairwise(64 * n // config.n_blocks for n in range(config.n_blocks + 1))
    )
    block_radius = config.radius // config.n_blocks

    def explode_blocks(fingerprint_col: str) -> Column:
        keys = (
            F.shiftrightunsigned(
                F.shiftleft(fingerprint_col, 64 - high), 64 - high + low
            )
            for low, high in blocks
        )
        return F.posexplode(F.array(*keys)).alias("block", "key")

    def get_flip_masks(n_bits: int) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for n in range(block_radius + 1)
            for bits in combinations(range(n_bits), n)
        ]

    masks = F.from_json(
        F.lit(str([get_flip_masks(high - low) for low, high in blocks])),
        "array<array<bigint>>",
    )
    entries = index.prints.select("*", explode_blocks("item_fingerprint")).withColumn(
        "flips", F.explode(masks[F.col("block")])
    )
    entries = entries.withColumn("key", F.col("key").bitwiseXOR(F.col("flips"))).drop(
        "flips"
    )
    in_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
        <= config.radius
    )
    has_min_weight = (
        F.col("window_weight") / F.col("item_weight") >= config.min_similarity
    )
    shards = index.terms.select("shingle", "length", "shard").distinct()
    probes = lookup_join(windows, shards, ["shingle", "length"]).select(
        "*", explode_blocks("fingerprint")
    )
    matches = lookup_join(
        probes,
        entries,
        ["shard", "length", "block", "key"],
        condition=in_radius & has_min_weight,
    )
    return matches.select(*_WINDOW_KEYS, "item", "item_weight").distinct()


def _compute_shared_weights(
    candidates: DataFrame, hits: DataFrame, index: _BenchmarkIndex
) -> DataFrame:
    """Compute the ``shared`` weight and the start and end offsets of the common shingles of each window-item pair."""
    in_window = (F.col("position") - F.col("start")).between(
        0, F.col("length") - F.col("owner.width")
    )
    chunked_hits = _repartition_by_chunk(_explode_to_chunks(hits, index.longest))
    window_hits = equi_join(
        candidates, chunked_hits.hint("merge"), _CHUNK_KEYS, condition=in_window
    )
    shared_hits = lookup_join(
        window_hits, index.terms.select("item", "shingle", "count"), ["item", "shingle"]
    )
    occurrence = F.row_number().over(
        Window.partitionBy(*candidates.columns, "shingle").orderBy("position")
    )
    words = _extract_weighted_words(
        shared_hits.withColumn("nth", occurrence).where(F.col("nth") <= F.col("count")),
        candidates.columns,
    )
    aggregates = F.struct(F.sum("weight"), F.min("position"), F.max("position") + 1)
    overlap = aggregates.cast("struct<shared: bigint, start: int, end: int>").alias(
        "found"
    )
    return (
        words.groupBy(*candidates.columns)
        .agg(overlap)
        .select("owner", "item", "item_weight", "found.*")
    )
