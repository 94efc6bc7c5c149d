"""Split Arrow string arrays into words on ASCII whitespace. Null texts contain no words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymap.llm.arrays import slice_by_size, concat_ranges

# Bytes of text a task processes at a time. Intermediate arrays can use about 20 times as much memory.
SLICE_BYTES = 4 * 2**20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``limit`` bytes of ``column``. Individual values are never split."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(word_lists.offsets, word_lists.values)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = split_words(texts)
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each given span of words as a space-separated string."""
        phrase_offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        phrase_words = self.distinct.take(
            self.ids[concat_ranges(starts, lengths)]
        ).cast(pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(phrase_offsets, phrase_words), " "
        )
