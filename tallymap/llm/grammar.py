"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999), with random-access decoding."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallymap.llm.arrays import run_bounds, splitmix64

# A rule takes as much storage as four sequence symbols, so replacing a less frequent pair saves no space.
MIN_COUNT = 5
# Each pass replaces all pairs that reach a frequency threshold, which drops by this factor between passes.
PASS_FACTOR = 4
_FILTER_BITS = 19


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` is the token id ``alphabet[s]``, or a nonterminal if ``s >= len(alphabet)``.

    Nonterminal ``r`` stands for ``lefts[r]`` followed by ``rights[r]``, and expands to ``lengths[r]`` token ids.
    Expanding every symbol in ``sequence`` reconstructs the shard.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int = MIN_COUNT) -> "Grammar":
        """Build a grammar by replacing the most frequent pairs with new symbols until none occurs ``min_count`` times."""
        if min_count < 2:
            raise ValueError("A rule must replace at least two pairs.")
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(ids)
        lefts = np.empty(0, np.int64)
        rights = np.empty(0, np.int64)
        lengths = np.ones(len(alphabet), np.int64)
        active, threshold = None, len(ids)
        while len(sequence if active is None else active) >= min_count:
            n_symbols = len(lengths)
            firsts, seconds = (
                (sequence[:-1], sequence[1:])
                if active is None
                else (sequence[active], sequence[active + 1])
            )
            pairs = (
                firsts * (np.uint32 if n_symbols <= 2**16 else np.uint64)(n_symbols)
                + seconds
            )
            frequent_pairs, threshold = _select_frequent_pairs(
                pairs, min_count, threshold
            )
            if not len(frequent_pairs):
                break
            occurrences, ranks = _find_occurrences(pairs, frequent_pairs)
            occurrences = occurrences if active is None else active[occurrences]
            positions, ranks = _remove_overlaps(occurrences, ranks)
            # Skip pairs left with too few occurrences after overlaps with more frequent pairs are removed.
            has_rule = (
                2 * np.bincount(ranks, minlength=len(frequent_pairs)) >= min_count
            )
            to_replace = np.flatnonzero(has_rule[ranks])
            positions = positions[to_replace]
            ranks = ranks[to_replace]
            sequence[positions] = (n_symbols - 1 + np.cumsum(has_rule))[ranks]
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            sequence = sequence.compress(keep_mask)
            # Later pairs at a rare pair's position cannot be more frequent, so only the other positions stay active.
            active = occurrences if threshold <= min_count else active
            if active is not None:
                is_removed = ~keep_mask[active + 1]
                active = (active - np.cumsum(is_removed))[~is_removed]
            left, right = np.divmod(
                frequent_pairs[has_rule].astype(np.int64), n_symbols
            )
            lefts = np.append(lefts, left)
            rights = np.append(rights, right)
            lengths = np.append(lengths, lengths[left] + lengths[right])
        return cls(alphabet, lefts, rights, lengths[len(alphabet) :], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the stored lengths to skip symbols outside that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        ends = np.cumsum(lengths.take(self.sequence))
        symbol_slice = slice(
            np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        )
        symbols = self.sequence[symbol_slice].astype(np.int64)
        positions = ends[symbol_slice] - lengths[symbols] - start
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            terminal = np.flatnonzero(in_range & (symbols < n_terminals))
            ids[positions[terminal]] = self.alphabet[symbols[terminal]]
            nonterminal = np.flatnonzero(in_range & (symbols >= n_terminals))
            rules = symbols[nonterminal] - n_terminals
            positions = positions[nonterminal]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.int64
            )
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rules)]]]
            )
        return ids


def _select_frequent_pairs(
    pairs: np.ndarray, min_count: int, prev_threshold: int
) -> tuple[np.ndarray, int]:
    """Return the pairs to replace in one pass, most frequent first, and the frequency threshold applied.

    Ties are broken by hash to keep chains of overlapping pairs short.
    """
    sorted_pairs = np.sort(pairs)
    sorted_pairs = sorted_pairs[min_count - 1 :].compress(
        sorted_pairs[min_count - 1 :] == sorted_pairs[: 1 - min_count]
    )
    bounds = run_bounds(sorted_pairs)
    counts = np.diff(bounds) + min_count - 1
    threshold = min(counts.max(initial=0), prev_threshold) // PASS_FACTOR
    is_frequent = counts >= threshold
    frequent_pairs = sorted_pairs[bounds[:-1][is_frequent]]
    return (
        frequent_pairs[
            np.lexsort(
                (splitmix64(frequent_pairs.astype(np.uint64)), -counts[is_frequent])
            )
        ],
        threshold,
    )


def _find_occurrences(
    pairs: np.ndarray, target_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's position in ``pairs`` and index in ``target_pairs``. A hash prefilter skips most lookups."""

    def hash_to_bucket(values: np.ndarray) -> np.ndarray:
        return (values.astype(np.uint32, copy=False) * np.uint32(0x9E3779B1)) >> (
            32 - _FILTER_BITS
        )

    hash_filter = np.zeros(2**_FILTER_BITS, bool)
    hash_filter[hash_to_bucket(target_pairs)] = True
    positions = np.flatnonzero(hash_filter.take(hash_to_bucket(pairs)))
    ranks = pd.Index(target_pairs).get_indexer(pairs[positions])
    matches = np.flatnonzero(ranks >= 0)
    return positions[matches], ranks[matches]


def _remove_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps by keeping the more frequent pair, or every other pair in a run of the same symbol."""
    repeats = np.flatnonzero((np.diff(positions) == 1) & (ranks[1:] == ranks[:-1])) + 1
    bounds = run_bounds(repeats - np.arange(len(repeats)))
    is_candidate = np.ones(len(positions), bool)
    is_candidate[
        repeats[
            (np.arange(len(repeats)) - np.repeat(bounds[:-1], np.diff(bounds))) % 2 == 0
        ]
    ] = False
    selected_batches = []
    pending = np.flatnonzero(is_candidate)
    while len(pending):
        overlaps = np.diff(positions[pending]) == 1
        pending_ranks = ranks[pending]
        is_selected = np.ones(len(pending), bool)
        is_selected[1:] &= ~(overlaps & (pending_ranks[:-1] < pending_ranks[1:]))
        is_selected[:-1] &= ~(overlaps & (pending_ranks[1:] < pending_ranks[:-1]))
        is_resolved = is_selected.copy()
        is_resolved[1:] |= overlaps & is_selected[:-1]
        is_resolved[:-1] |= overlaps & is_selected[1:]
        selected_batches.append(pending.compress(is_selected))
        pending = pending.compress(~is_resolved)
    selected = np.concatenate(selected_batches)
    return positions[selected], ranks[selected]
