"""Size-balanced sharding that keeps groups intact (minimax contiguous partitioning). Runs entirely in the JVM.

Documents are grouped by key, and the groups are sorted by key. A capacity is feasible if greedily packing whole groups
into consecutive shards fits all of them. Binary search finds the smallest feasible capacity, and greedy packing at
that capacity determines the shard boundaries.

A group larger than the capacity gets its own shard. This still minimizes the largest shard, and keeps the other shards
balanced instead of letting them all grow to that group's size.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymap.functions.text import null_to_empty
from tallymap.llm.staging import Workspace
from tallymap.operators.joins import with_join_hint
from tallymap.operators.ordering import cluster_for_write, with_rank
from tallymap.sinks.tables import Table

N_SHARDS = 8
# Each pass checks all capacities reachable in this many binary search steps at once. Does not affect the result.
BISECTIONS_PER_PASS = 12


def text_key() -> Column:
    """Return a hash key that groups identical texts and orders groups pseudorandomly. Null text counts as empty."""
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def text_size() -> Column:
    """Return the text length in UTF-8 bytes, plus one for the end-of-document marker."""
    return F.octet_length(null_to_empty("text")).cast("bigint") + 1


@dataclass(frozen=True)
class ShardBoundaries:
    """The smallest feasible ``capacity`` and the starting ``keys`` of all shards after the first."""

    capacity: int
    keys: list

    def shard_of(self, key: Column) -> Column:
        """Return the shard index: the number of boundaries <= ``key``, found by binary search. Nulls sort first."""
        if not self.keys:
            return F.lit(0)
        boundaries = F.lit(self.keys)
        steps = F.lit([2**bit for bit in reversed(range(len(self.keys).bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                F.get(boundaries, n + step - 1) <= key, n + step
            ).otherwise(n),
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int = N_SHARDS,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Write ``docs`` to the ``shards`` table in ``folder``, partitioned by shard, and return it via ``read_shards``.

    ``key`` is the scalar grouping and sort key, and ``size`` is the weight used to balance shards; they default to
    ``text_key`` and ``text_size``. Each shard is sorted by key and ``doc_id``. Texts are shuffled once using range
    partitioning, so a large shard or group is written by multiple tasks.

    Null keys sort first, null text counts as empty, and texts are never split. All rows are written, including
    duplicates, and ties get adjacent slots. No shard is empty unless there are fewer groups than shards; empty input
    produces no shards. Columns named ``shard``, ``serial`` or ``slot`` are replaced; all others are preserved.
    """
    key = (text_key() if key is None else key).alias("key")
    size = text_size() if size is None else size
    boundaries = find_shard_boundaries(docs.select(key, size.alias("size")), n_shards)
    sharded = docs.select(_row_struct(), key).withColumn(
        "shard", boundaries.shard_of(F.col("key"))
    )
    sort_cols = ["shard", "key", "row.doc_id"]
    rows = cluster_for_write(sharded, sort_cols, sort_cols).select(
        "row.*", "shard", F.monotonically_increasing_id().alias("serial")
    )
    _table(docs.sparkSession, folder).replace(rows, capacity=boundaries.capacity)
    return read_shards(docs.sparkSession, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents with their ``shard`` and ``slot``, a contiguous zero-based index within the shard."""
    stored = _table(spark, folder).read()
    # The high bits of ``serial`` identify the writer task; the low bits are the row index within that task.
    rows = stored.select(
        _row_struct(), "shard", "serial", F.shiftright("serial", 33).alias("task")
    )
    task_stats = rows.groupBy("shard", "task").agg(
        F.min("serial").alias("first"), F.count("*").alias("n_rows")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("task")
    ) - F.col("n_rows")
    offsets = with_join_hint(
        task_stats.select(
            "shard", "task", (n_preceding - F.col("first")).alias("shift")
        )
    )
    return rows.join(offsets, ["shard", "task"]).select(
        "row.*", "shard", F.expr("serial + shift").alias("slot")
    )


def find_shard_boundaries(
    sizes: DataFrame, n_shards: int, bisections_per_pass: int = BISECTIONS_PER_PASS
) -> ShardBoundaries:
    """Partition ``sizes(key, size)`` into ``n_shards`` key ranges. Sizes that are null or below 1 count as 1.

    The groups are not collected to the driver. Filling a shard takes one lookup for all capacities in a pass, which
    reads only the range of groups where those shards could end.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest(F.col("size").cast("bigint"), F.lit(1))
    groups = (
        sizes.groupBy("key").agg(F.sum(size).alias("size")).withColumn("line", F.lit(0))
    )
    with Workspace() as workspace:
        ranked = with_rank(groups, ["key"], ["line"], "size", workspace.store)
        end = F.col("running_weight")
        staged = workspace.stage(
            ranked.select(
                "key",
                "position",
                (end - F.col("size")).alias("start"),
                end.alias("end"),
            ),
            n_groups=F.count("*"),
            total=F.max("end"),
            largest=F.max(F.col("end") - F.col("start")),
        )
        if not staged.measures["n_groups"]:
            return ShardBoundaries(0, [])
        group_offsets = _GroupOffsets(staged.rows, **staged.measures)
        n_shards = min(n_shards, group_offsets.n_groups)
        capacity = group_offsets.smallest_capacity(n_shards, bisections_per_pass)
        return ShardBoundaries(capacity, group_offsets.first_keys(capacity, n_shards))


@dataclass(frozen=True)
class _GroupOffsets:
    """Contiguous offset ranges ``groups(key, position, start, end)``, covering 0 to ``total``."""

    groups: DataFrame
    n_groups: int
    total: int
    largest: int

    def smallest_capacity(self, n_shards: int, bisections_per_pass: int) -> int:
        """Find the minimum feasible capacity. Mean size + largest group suffices: full shards then exceed the mean."""
        mean_size = -(-self.total // n_shards)
        low = mean_size if self.largest <= mean_size else 1
        high = mean_size + self.largest
        while low < high:
            step = -(-(high - low + 1) // 2**bisections_per_pass)
            capacities = range(high - step, low - 1, -step)
            ends = [0] * len(capacities)
            for _ in range(n_shards):
                ends = self._fill_one(ends, capacities)
            high -= step * ends.count(self.total)
            low = max(low, high - step + 1)
        return high

    def first_keys(self, capacity: int, n_shards: int) -> list:
        """Return the boundary keys from greedy packing, moved earlier where needed to keep later shards non-empty."""
        greedy_starts = list(self._greedy_cuts(capacity, n_shards - 1))
        is_reserved = F.col("position") > self.n_groups - len(greedy_starts)
        keys = dict(
            self.groups.where(F.col("start").isin(greedy_starts) | is_reserved)
            .select("start", "key")
            .collect()
        )
        max_starts = sorted(keys)[len(keys) - len(greedy_starts) :]
        return [keys[start] for start in map(min, greedy_starts, max_starts)]

    def _greedy_cuts(self, capacity: int, n_boundaries: int) -> Iterator[int]:
        end = 0
        for _ in range(n_boundaries):
            [end] = self._fill_one([end], [capacity])
            yield end

    def _fill_one(self, starts: Sequence[int], capacities: Sequence[int]) -> list[int]:
        """Return the shard end offset for each (start, capacity) pair, stopping before the first overflowing group."""
        limits = [start + capacity for start, capacity in zip(starts, capacities)]
        overflow_groups = self._groups_at(
            sorted({limit for limit in limits if limit < self.total})
        )
        bounds = (
            overflow_groups.get(limit, (self.total, self.total)) for limit in limits
        )
        return [
            lower if lower > start else upper
            for start, (lower, upper) in zip(starts, bounds)
        ]

    def _groups_at(self, offsets: Sequence[int]) -> dict[int, tuple[int, int]]:
        """Map each of the ascending ``offsets`` to the start and end of the group containing it.

        The offset range is divided into about one bucket per offset, turning the range join into an equi-join.
        """
        if not offsets:
            return {}
        min_offset, max_offset = offsets[0], offsets[-1]
        start = F.col("start")
        end = F.col("end")
        offset = F.col("offset")

        def to_bucket(position: Column) -> Column:
            relative_offset = (
                F.least(F.greatest(position, F.lit(min_offset)), F.lit(max_offset))
                - min_offset
            )
            return F.call_function(
                "div",
                relative_offset,
                F.lit((max_offset - min_offset) // len(offsets) + 1),
            )

        exploded = F.explode(
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
        ).alias("offset")
        probes = (
            self.groups.sparkSession.range(1, numPartitions=1)
            .select(exploded)
            .withColumn("cell", to_bucket(offset))
        )
        candidates = self.groups.where((end > min_offset) & (start <= max_offset))
        bucketed = candidates.withColumn(
            "cell", F.explode(F.sequence(to_bucket(start), to_bucket(end - 1)))
        )
        matches = bucketed.join(F.broadcast(probes), "cell").where(
            (start <= offset) & (offset < end)
        )
        return {
            position: tuple(bounds)
            for position, *bounds in matches.select(offset, start, end).collect()
        }


def _table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, "shards", partition_by="shard")


def _row_struct() -> Column:
    """Pack the document columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").dropFields("shard", "serial", "slot").alias("row")
