"""Pack thousands of small integer records into one binary payload per row for shuffling.

One Spark row per token would be several times the size of the text and take longer than all other processing. Records
are stored as the columns of an integer matrix, whose first row holds each record's destination shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallymap.llm.arrays import group_sums, run_bounds, splitmix64
from tallymap.llm.words import slice_batches

PAYLOAD_SCHEMA = "shard int, parcel binary"
FAN_OUT = 1024
SHARDS_PER_TASK = 4
Records = np.ndarray | Sequence[np.ndarray]


def pack(records: Records) -> bytes:
    """Serialize and compress a matrix, grouping bytes into planes by significance and dropping leading zero bytes."""
    rows = [np.ascontiguousarray(row, "<i8").view("<u8") for row in records]
    widths = [max((int(row.max(initial=0)).bit_length() + 7) // 8, 1) for row in rows]
    planes = np.empty((sum(widths), len(rows[0])), np.uint8)
    np.concatenate(
        [
            row.view(np.uint8).reshape(-1, 8).T[:width]
            for row, width in zip(rows, widths)
        ],
        out=planes,
    )
    return bytes([len(rows), *widths]) + zstandard.compress(planes, 1)


def unpack(payloads: Iterable[pa.Scalar]) -> np.ndarray:
    """Deserialize one or more payloads and concatenate their records into a single matrix."""
    matrices = []
    for data in (memoryview(payload.as_buffer()) for payload in payloads):
        widths = list(data[1 : 1 + data[0]])
        planes = iter(
            np.frombuffer(zstandard.decompress(data[1 + data[0] :]), np.uint8).reshape(
                sum(widths), -1
            )
        )
        matrices.append([list(islice(planes, width)) for width in widths])
    bounds = np.cumsum([0, *(len(matrix[0][0]) for matrix in matrices)]).tolist()
    buffer = np.zeros((len(matrices[0]), bounds[-1], 8), np.uint8)
    for matrix, (start, stop) in zip(matrices, pairwise(bounds)):
        for row, planes in enumerate(matrix):
            for byte_idx, plane in enumerate(planes):
                buffer[row, start:stop, byte_idx] = plane
    return buffer.view("<i8")[..., 0]


def stable_argsort(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard. Downcasting lets small integers sort in linear time."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


@dataclass(frozen=True)
class ShardRouter:
    """Route records to ``n_shards`` shards.

    A task partitions its records into at most ``fan_out`` payloads to keep them large. If there are more shards than
    that, each payload covers a range of shards and is split further over a few shuffle rounds. Records sent together
    to the same shard arrive together and in order.
    """

    n_shards: int
    fan_out: int = FAN_OUT

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % self.n_shards).view(np.int64)

    def send(self, records: Records) -> pa.RecordBatch:
        return _partition_records(records, self._widths()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Repartition the payloads from ``send`` until each one targets a single ``shard``."""
        for width in self._widths()[1:]:
            shuffled = payloads.hint("rebalance", "shard").sortWithinPartitions("shard")
            payloads = shuffled.mapInArrow(
                partial(_repartition_payloads, width), PAYLOAD_SCHEMA
            )
        return payloads

    @property
    def n_tasks(self) -> int:
        return -(-self.n_shards // SHARDS_PER_TASK) or 1

    def gather(self, df: DataFrame) -> GroupedData:
        """Group ``df`` by ``shard``, with only a few shards per task regardless of corpus size."""
        return df.repartitionById(self.n_tasks, "shard").groupBy("shard")

    def send_by_key(
        self, keys: np.ndarray, *value_arrays: np.ndarray
    ) -> pa.RecordBatch:
        return self.send([self.shard_of(keys), keys, *value_arrays])

    def sum_by_key(self, payloads: DataFrame, *names: str) -> DataFrame:
        """Sum the values in the payloads from ``send_by_key``, returning one row per key with columns ``names``."""

        def sum_shard(shard: pa.Table) -> pa.Table:
            _, keys, *value_arrays = unpack(shard["parcel"])
            groups, keys = pd.factorize(keys)
            return pa.table(
                [
                    keys,
                    *(group_sums(groups, values, len(keys)) for values in value_arrays),
                ],
                list(names),
            )

        return self.gather(self.deliver(payloads)).applyInArrow(
            sum_shard, ", ".join(f"{n} bigint" for n in names)
        )

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.n_shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _partition_records(records: Records, width: int) -> pa.RecordBatch:
    """Pack records into one payload per range of ``width`` shards, preserving record order."""
    targets = (records[0] // width).astype(np.int32)
    order = stable_argsort(targets)
    bounds = run_bounds(targets[order])
    payloads = [
        pack([row.take(order[start:stop]) for row in records])
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "shard": targets[order[bounds[:-1]]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _repartition_payloads(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "parcel"):
        yield _partition_records(unpack(batch["parcel"]), width)
