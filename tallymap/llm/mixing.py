"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996). Runs entirely in the JVM.

Each source is shuffled and split into blocks, and the mixture's positions are grouped into block-sized slots. Block
``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``, capped at the end of the mixture. Each position is assigned a document from the released block
with the earliest deadline. No block misses its deadline, so every source always deviates from its target share by
less than one block.

A source's weight is its exact quota as a fraction of the mixture, however small, and a partial final block uses only
as many positions as it has documents. The result matches sequential scheduling, but is computed in parallel, and no
single task processes all sources or all positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.staging import StagedTable, Workspace
from tallymap.operators.joins import equi_join, lookup_join
from tallymap.operators.ordering import with_rank

BLOCK_DOCS = 8
# Number of consecutive positions processed together. Does not affect the result.
PERIOD_SLOTS = 3600
MAX_SHARE = 0.1
SCHEDULE = ["selected", "weight", "block", "release", "deadline", "slot", "position"]
# Approximate number of buckets per shuffle partition when ranking rows within each source.
_BUCKETS_PER_PARTITION = 16
# Number of sub-tiers that each tier is split into per scheduler pass.
_FAN_OUT = 16


def compute_capped_weights(docs: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Return ``(source, weight)``, where the weight is the source's capped document count.

    The cap is ``max_share`` of all documents, or an equal share per source if that is larger. Mixing at these weights
    downsamples dominant sources and keeps every document from the others.
    """
    sizes = StagedTable(
        docs.groupBy("source").count(), n_docs=F.sum("count"), n_sources=F.count("*")
    )
    cap = (sizes.measures["n_docs"] or 0) * max(
        max_share, 1 / max(sizes.measures["n_sources"], 1)
    )
    return sizes.rows.select("source", F.least("count", F.lit(cap)).alias("weight"))


def compute_quality_weights(
    docs: DataFrame, labels: DataFrame, max_share: float = MAX_SHARE
) -> DataFrame:
    """Scale ``compute_capped_weights`` by each source's fraction of good documents in ``labels(doc_id, quality)``.

    Laplace smoothing adds one good and one bad label per source, so an unlabeled source scores 0.5.
    """
    doc_quality = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    score = ((F.zeroifnull(F.sum("quality")) + 1) / (F.count("quality") + 2)).alias(
        "good"
    )
    scores = (
        lookup_join(docs.select("doc_id", "source"), doc_quality, ["doc_id"], "left")
        .groupBy("source")
        .agg(score)
    )
    weights = equi_join(
        compute_capped_weights(docs, max_share), scores, ["source"], null_safe=True
    )
    return weights.select("source", (F.col("weight") * F.col("good")).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    n_docs: int | None = None,
    block_docs: int = BLOCK_DOCS,
    period_slots: int = PERIOD_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Schedule a mixture of ``n_docs`` documents, sampling each ``source`` in proportion to ``weights``.

    Defaults to the largest mixture possible without replacement. Every input row is returned with its own columns plus
    the ``SCHEDULE`` columns, which overwrite any of the same name: a ``selected`` flag and, for selected rows, the
    source's ``weight`` as a fraction of all positions, the ``block`` with its ``release`` and ``deadline``, and the
    row's ``slot`` and ``position``. Positions are zero-based and contiguous. After a partial block, later blocks no
    longer align with slot boundaries and may be preempted by a higher-priority block. Any number of sources is
    supported, and ``period_slots`` only controls how the work is partitioned.

    Null is treated as a regular source. Sources without a positive, finite weight are not selected, multiple weights
    for a source are summed, and weights without documents are ignored. Duplicate rows each get a position. Document
    text does not affect the schedule, and empty input produces empty output.
    """
    with Workspace() as workspace:
        return StagedTable(
            _build_schedule(
                docs, weights, workspace, n_docs, block_docs, period_slots, seed
            )
        ).rows


def select_in_mixture_order(
    docs: DataFrame, weights: DataFrame, **options: int
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, unchanged and sorted by position.

    Only ids are scheduled, and the text is joined back once. Rows with a null or duplicate id have no unique join
    key, so they pass through the scheduler in full instead.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    ambiguous_ids = (
        docs.groupBy("doc_id")
        .count()
        .where((F.col("count") > 1) | F.isnull("doc_id"))
        .select("doc_id")
    )
    unique_rows = lookup_join(
        rows, ambiguous_ids, ["doc_id"], "left_anti", null_safe=True
    )
    ambiguous_rows = lookup_join(
        rows, ambiguous_ids, ["doc_id"], "left_semi", null_safe=True
    )
    with Workspace() as workspace:
        entries = workspace.store(
            unique_rows.drop("document").unionByName(
                ambiguous_rows, allowMissingColumns=True
            )
        )
        mixture = mix_sources(entries, weights, **options).where("selected")
    positions = mixture.where(F.isnull("document")).select("doc_id", "position")
    scheduled = unique_rows.join(positions.hint("merge"), "doc_id").select(
        "position", "document"
    )
    scheduled = scheduled.union(
        mixture.where(F.isnotnull("document")).select("position", "document")
    )
    return scheduled.orderBy("position").select("document.*")


def _build_schedule(
    docs: DataFrame,
    weights: DataFrame,
    workspace: Workspace,
    n_docs: int | None,
    block_docs: int,
    period_slots: int,
    seed: int,
) -> DataFrame:
    sources = workspace.stage(
        _compute_quotas(docs, weights, n_docs, workspace),
        n_docs=F.zeroifnull(F.sum("quota")),
    )
    n_docs = sources.measures["n_docs"]
    entries = _build_schedule_entries(sources.rows, n_docs, block_docs, period_slots)
    entries = _earliest_deadline_first(entries, n_docs, period_slots, workspace)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    ranked = _rank_within_source(
        docs.select(F.struct("*").alias("row"), "source", sort_key.alias("draw")),
        sources.rows,
    )

    joined = equi_join(
        ranked, entries.hint("merge"), ["source", "rank"], "left", null_safe=True
    )
    position = F.col("slot")
    doc_offsets = (
        F.when(position.isNotNull(), F.col("rank")),
        F.col("release"),
        F.col("deadline"),
        position,
    )
    schedule = [
        position.isNotNull(),
        F.col("weight"),
        *(_div(offset, block_docs) for offset in doc_offsets),
        position,
    ]
    input_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in SCHEDULE
    )
    return joined.select(
        *input_columns,
        *(column.alias(name) for name, column in zip(SCHEDULE, schedule)),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_quotas(
    docs: DataFrame, weights: DataFrame, n_docs: int | None, workspace: Workspace
) -> DataFrame:
    """Compute each source's document ``quota`` and the ``n_buckets`` used to rank its rows."""
    weight = F.col("weight").cast("double")
    valid = (
        weights.where((weight > 0) & (weight < float("inf")))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sizes = workspace.stage(
        equi_join(
            docs.groupBy("source").count(), valid, ["source"], "left", null_safe=True
        ).fillna(0, "weight"),
        n_docs=F.sum("count"),
        weight=F.sum("weight"),
        docs_per_weight=F.min(F.try_divide("count", "weight")),
    )
    total_weight = sizes.measures["weight"] or 1.0
    docs_per_weight = (
        (sizes.measures["docs_per_weight"] or 0.0)
        if n_docs is None
        else n_docs / total_weight
    )
    n_buckets = _BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quota = F.least("count", F.round(F.col("weight") * docs_per_weight)).cast("bigint")
    return sizes.rows.select(
        "source",
        quota.alias("quota"),
        F.ceil(F.col("count") * n_buckets / (sizes.measures["n_docs"] or 1)).alias(
            "n_buckets"
        ),
    )


def _build_schedule_entries(
    sources: DataFrame, n_docs: int, block_docs: int, period_slots: int
) -> DataFrame:
    """Generate one row per ``rank`` in the quota of each ``source``.

    Each row has the source's ``weight`` and its block's ``release`` and ``deadline``, both expressed as positions.
    """
    quota = F.col("quota")
    start = F.col("first")
    block = _div(F.col("rank"), block_docs).cast("decimal(19,0)")
    chunk_starts = F.sequence(F.lit(0), quota - 1, F.lit(period_slots))
    chunks = (
        sources.where(quota > 0)
        .withColumn("first", F.explode(chunk_starts))
        .repartition("source", "first")
    )
    deadline_slot = F.least(
        _div((block + 1) * n_docs + quota - 1, quota), F.lit(-(-n_docs // block_docs))
    )
    return chunks.withColumn(
        "rank", F.explode(F.sequence(start, F.least(start + period_slots, quota) - 1))
    ).select(
        "source",
        "rank",
        F.try_divide(quota, F.lit(n_docs)).alias("weight"),
        (_div(block * n_docs, quota) * block_docs).alias("release"),
        (deadline_slot * block_docs).alias("deadline"),
    )


def _earliest_deadline_first(
    entries: DataFrame, n_slots: int, period_slots: int, workspace: Workspace
) -> DataFrame:
    """Assign each entry a ``slot``, which from here on means a single position. Deadline ties are broken by source.

    A *tier* is a group of ``width`` entries that are consecutive in priority order. The slots a tier occupies do not
    depend on the order within it, so all entries and slots start in one tier, which is split repeatedly until each
    tier has one entry and one slot.
    """
    ranked = with_rank(entries, ["deadline", "source", "rank"], store=workspace.store)
    queue = workspace.store(ranked.withColumn("urgency", F.col("position") - 1))
    slots = entries.sparkSession.range(n_slots).select(
        F.lit(0).cast("bigint").alias("tier"), F.col("id").alias("slot")
    )
    width, previous = 1, None
    while width < n_slots:
        width *= _FAN_OUT
    while width > 1:
        width //= _FAN_OUT
        staged = workspace.stage(_split_tiers(queue, slots, width, period_slots))
        if previous:
            workspace.discard(previous)
        slots, previous = staged.rows, staged
    return queue.join(slots.hint("merge"), F.col("urgency") == F.col("tier")).select(
        *entries.columns, "slot"
    )


def _split_tiers(
    queue: DataFrame, slots: DataFrame, width: int, period_slots: int
) -> DataFrame:
    """Assign each ``slot`` of a ``tier`` to its highest-priority sub-tier (``width`` entries) with a pending entry.

    For each split between sub-tiers, the *balance* is the running count of releases on the higher-priority side minus
    the running count of the tier's slots. That side has nothing pending exactly when the balance reaches a new
    negative minimum, in which case the slot goes to the lower-priority side. Balances are computed per period, and
    only each period's sum and minimum are needed to carry its backlog forward.
    """
    splits = range(1, _FAN_OUT)
    subtier = _div(F.col("urgency"), width)
    releases = queue.select(
        _div(subtier, _FAN_OUT), "release", subtier % _FAN_OUT
    ).toDF("tier", "slot", "part")
    n_free = F.count_if(F.isnull("part"))
    deltas = (
        releases.unionByName(slots, allowMissingColumns=True)
        .groupBy("tier", "slot")
        .agg(
            n_free.alias("n_free"),
            *(
                (F.count_if(F.col("part") < n) - n_free).alias(f"change_{n}")
                for n in splits
            ),
        )
        .withColumn("period", _div(F.col("slot"), period_slots))
    )
    by_slot = Window.partitionBy("tier", "period").orderBy("slot")
    by_period = Window.partitionBy("tier").orderBy("period")
    running_frame = (Window.unboundedPreceding, 0)
    preceding_frame = (Window.unboundedPreceding, -1)
    balances = deltas.withColumns(
        {
            f"balance_{n}": F.sum(f"change_{n}").over(
                by_slot.rowsBetween(*running_frame)
            )
            for n in splits
        }
    )
    periods = balances.groupBy("tier", "period").agg(
        *(F.sum(f"change_{n}").alias(f"sum_{n}") for n in splits),
        *(F.min(f"balance_{n}").alias(f"low_{n}") for n in splits),
    )
    periods = periods.withColumns(
        {
            f"opening_{n}": F.zeroifnull(
                F.sum(f"sum_{n}").over(by_period.rowsBetween(*preceding_frame))
            )
            for n in splits
        }
    )

    def get_backlog(n: int) -> Column:
        prior_min = F.min(F.col(f"opening_{n}") + F.col(f"low_{n}")).over(
            by_period.rowsBetween(*preceding_frame)
        )
        return (F.col(f"opening_{n}") - F.least(prior_min, F.lit(0))).alias(
            f"backlog_{n}"
        )

    def crosses_split(n: int) -> Column:
        prior_min = F.min(f"balance_{n}").over(by_slot.rowsBetween(*preceding_frame))
        return (
            F.col(f"balance_{n}") < F.least(prior_min, -F.col(f"backlog_{n}"))
        ).cast("bigint")

    joined = balances.join(
        periods.select("tier", "period", *map(get_backlog, splits)).hint("merge"),
        ["tier", "period"],
    )
    assigned = joined.select(
        sum(map(crosses_split, splits), F.col("tier") * _FAN_OUT).alias("taker"),
        "slot",
        "n_free",
    )
    return assigned.where(F.col("n_free") > 0).select(
        F.col("taker").alias("tier"), "slot"
    )


def _rank_within_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` within its source, ordered by the random sort key ``draw``.

    Each source is range-partitioned on ``draw`` into a number of buckets proportional to its size. Buckets are ranked
    independently and offset by the row count of the preceding buckets, so no task has to process an entire source.
    """
    bucket = F.shiftright(F.shiftright("draw", 31) * F.col("n_buckets"), 32)
    bucketed = lookup_join(df, sources.drop("quota"), ["source"], null_safe=True)
    bucketed = bucketed.withColumn("range", F.struct("source", bucket.alias("bucket")))
    rows_before = F.sum("count").over(
        Window.partitionBy("range.source").orderBy("range.bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("range")
        .count()
        .select("range", rows_before.alias("rows_before"))
    )
    row_num = F.row_number().over(Window.partitionBy("range").orderBy("draw"))
    return bucketed.join(offsets.hint("shuffle_hash"), "range").withColumn(
        "rank", F.col("rows_before") + row_num - 1
    )
