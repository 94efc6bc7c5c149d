"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymap.llm.arrays import slice_by_size, concat_ranges, run_bounds

# Each pass takes one step per byte of the longest string, so longer runs without whitespace are split into chunks of
# about this size. Chunks end at positions that no piece spans, so their probabilities multiply to exactly the run's.
CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of pieces, with ids in sorted order. Every single byte is a piece, so any text can be segmented.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``parent * 256 + byte``. ``piece_of_step[i]`` is
    the id of the piece ending at that node, or negative if there is none.
    """

    steps: pd.Index
    piece_of_step: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        piece_ids = {
            piece: n
            for n, piece in enumerate(
                sorted({*pieces, *(bytes([byte]) for byte in range(256))})
            )
        }
        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            transitions,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes[1:]]),
            len(piece_ids),
        )

    def lattices(
        self, words: pa.Array, max_bytes: int
    ) -> Iterator[tuple[np.ndarray, "Lattice"]]:
        """Yield lattices of about ``max_bytes`` that cover ``words``, each with the word index of every chunk.

        Each word is prefixed with a space to match word-initial pieces.
        """
        prefixed = pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        offsets = np.frombuffer(
            prefixed.buffers()[1], np.int32, len(prefixed) + 1
        ).astype(np.int64)
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        long_word_ids = np.flatnonzero(np.diff(offsets) > CHUNK_BYTES)
        split_points = (
            offsets[n] + self._stretch_ends(data[offsets[n] : offsets[n + 1]])
            for n in long_word_ids
        )
        chunk_offsets = np.sort(np.concatenate([offsets, *split_points]))
        starts = chunk_offsets[:-1]
        lengths = np.diff(chunk_offsets)
        word_ids = np.searchsorted(offsets, starts, "right") - 1
        for batch in slice_by_size(lengths, max_bytes):
            yield word_ids[batch], Lattice(
                self,
                data[starts[batch.start] :][: lengths[batch].sum()],
                lengths[batch],
            )

    def matches(self, data: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        """Return the start, end and id of every piece in ``data`` that fits within ``bytes_left`` at its start."""
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(matches) + 1
            transitions = self.steps.get_indexer(
                nodes * 256 + data[starts + length - 1]
            )
            piece_ids = self.piece_of_step[transitions]
            matched = np.flatnonzero((transitions >= 0) & (piece_ids >= 0))
            matches.append(
                np.stack(
                    [starts[matched], starts[matched] + length, piece_ids[matched]]
                )
            )
            active = np.flatnonzero((transitions >= 0) & (bytes_left[starts] > length))
            starts = starts[active]
            nodes = transitions[active] + 1
        return np.concatenate(matches, axis=1)

    def _stretch_ends(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the earliest position that no piece spans, if any, in each ``CHUNK_BYTES`` window after the first."""
        starts, ends, _ = self.matches(word_bytes, np.arange(len(word_bytes), 0, -1))
        max_ends = np.zeros(len(word_bytes), np.int64)
        np.maximum.at(max_ends, starts, ends)
        split_points = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends[:-1]) == np.arange(1, len(word_bytes))
            )
            + 1
        )
        return split_points[np.diff(split_points // CHUNK_BYTES, prepend=0) > 0]


class Lattice:
    """A graph over a batch of strings, with a node at every byte boundary and an edge for every matching piece."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        string_ids = np.repeat(np.arange(len(lengths)), lengths)
        bytes_left = np.cumsum(lengths)[string_ids] - np.arange(len(data))
        self._lasts = np.cumsum(lengths + 1) - 1
        self._firsts = self._lasts - lengths
        depths = concat_ranges(np.zeros_like(lengths), lengths + 1)
        self._depths = depths.astype(np.int16 if lengths.max() < 2**15 else np.int32)

        starts, ends, self._pieces = vocabulary.matches(data, bytes_left)
        self._sources = starts + string_ids[starts]
        self._targets = ends + string_ids[starts]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each string's log-likelihood, marginalized over segmentations, per column of piece probabilities."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting strings by ``weights``."""
        log_alpha = self._forward(log_probabilities)
        log_beta = self._sweep(
            log_probabilities, self._lasts, self._targets, self._sources, -self._depths
        )
        string_ids = np.repeat(np.arange(len(weights)), self._lasts - self._firsts + 1)[
            self._sources
        ]
        edge_scores = (
            log_alpha[self._sources]
            + log_probabilities[self._pieces]
            + log_beta[self._targets]
        )
        posteriors = np.exp(edge_scores - log_alpha[self._lasts][string_ids])
        return np.bincount(
            self._pieces, posteriors * weights[string_ids], len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probabilities, self._firsts, self._sources, self._targets, self._depths
        )

    def _sweep(
        self,
        scores: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from ``start_nodes`` to each node.

        Edges leaving the same level all have distinct targets, so each level is processed in one vectorized update.
        """
        log_sums = np.full((len(levels), *scores.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        order = np.argsort(levels[sources], kind="stable")
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        for start, stop in pairwise(run_bounds(levels[sources])):
            incoming = log_sums.take(sources[start:stop], axis=0) + scores.take(
                piece_ids[start:stop], axis=0
            )
            current = log_sums.take(targets[start:stop], axis=0)
            log_sums[targets[start:stop]] = np.maximum(current, incoming) + np.log1p(
                np.exp(-np.abs(current - incoming))
            )
        return log_sums
