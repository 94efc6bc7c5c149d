"""Array helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``[start, start + length)``, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal ``columns`` starts, followed by the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def run_sums(amounts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(amounts))[bounds])


def group_sums(groups: np.ndarray, amounts: np.ndarray, n_groups: int) -> np.ndarray:
    """Exact sums of integers by group number, where ``bincount`` would round them to floats."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, groups, amounts)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes`` that each add up to at most ``limit`` plus their last item."""
    for start, stop in pairwise(
        run_bounds((np.cumsum(sizes) - sizes) // limit).tolist()
    ):
        yield slice(start, stop)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed unsigned hashes of 64-bit integers (the SplitMix64 finalizer)."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def releasing_memory(
    step: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Have a task's ``step`` hand unused memory back to the system before and after it runs.

    A Python worker outlives its task. What Arrow's allocator and the C library's have kept would otherwise add up from
    one kind of task to the next.
    """

    def release() -> None:
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    @wraps(step)
    def tidy_step(batches: Iterator) -> Iterator:
        release()
        yield from step(batches)
        release()

    return tidy_step


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut a stream that is sorted by the numeric ``keys`` anew, so that no group spans two batches.

    Unlike a grouped map, which makes a call per group, this lets one call work on thousands of small groups.
    """
    held = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*held, batch])
            last = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
            held = [batch[last:]]
            if last:
                yield batch[:last]
    yield from held
