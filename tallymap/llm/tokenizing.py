"""Encode Arrow string arrays as token ids, using a Hugging Face ``tokenizers`` definition."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymap.llm.words import Words

_PUNCTUATION = '.,;:!?*&%$#)"'
# Latin, Greek and Cyrillic letter ranges that are stable across Unicode versions.
_LETTERS = r"^[A-Za-zÀ-ÖØ-öø-įα-ωА-я]+$"
_PROBE_TEXT = "It's  THE\tend, (Señor)...\n42 ökonomisch!? a-b x. Ωμέγα да;"
_WORDS_PER_CALL = 64
_TEXTS_PER_CALL = 256
# The cache never evicts: the first distinct words seen tend to be the frequent ones.
_MAX_CACHED_WORDS = 2**19


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``; null texts produce no ids.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes words independently of their
    context. Each distinct word is then tokenized only once, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so tokenizer threads would only add contention and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems = pa.array([""])
        self._stem_ids = pa.array([[]], pa.list_(pa.uint32()))
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            probe = pa.array([_PROBE_TEXT])
            self._by_word = self._encode_by_word(probe).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return pa.ListArray.from_arrays(
            np.cumsum(lengths, dtype=np.int32), np.concatenate(ids)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode alphabetic stems (the common case) separately from any trailing punctuation, and other words whole."""
        words = Words.of(texts)
        stems = pc.ascii_rtrim(words.distinct, _PUNCTUATION)
        is_alphabetic = pc.match_substring_regex(stems, _LETTERS)
        suffixes = pc.replace_substring_regex(
            words.distinct, f"^[^{_PUNCTUATION}]+", "", max_replacements=1
        )
        stems = pc.if_else(is_alphabetic, pc.ascii_lower(stems), "").dictionary_encode()
        remainders = pc.if_else(
            is_alphabetic, suffixes, words.distinct
        ).dictionary_encode()
        stem_ids = self._recall(stems.dictionary)
        remainder_ids = self._encode_each(remainders.dictionary)
        parts = pa.concat_arrays(
            [stem_ids.take(stems.indices), remainder_ids.take(remainders.indices)]
        )
        interleaved = parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel())
        ids_by_word = _concat_lists(interleaved, np.arange(0, len(parts) + 1, 2))
        return _concat_lists(ids_by_word.take(words.ids), words.offsets)

    def _recall(self, stems: pa.Array) -> pa.ListArray:
        """Look up the token ids of ``stems``. Cache misses are encoded in batches and split on end-of-word tokens."""
        stem_indices = pc.index_in(self._stems, stems)
        cache_indices = np.full(len(stems), -1)
        cache_indices[stem_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            stem_indices.is_valid()
        ).to_numpy()
        misses = stems.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stems) + np.arange(len(misses))
        batch_offsets = np.append(
            np.arange(0, len(misses), _WORDS_PER_CALL), len(misses)
        ).astype(np.int32)
        ids = self._encode_each(
            pc.binary_join(pa.ListArray.from_arrays(batch_offsets, misses), " ")
        ).values
        bounds = np.append(
            0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        ).astype(np.int32)
        encoded = (
            pa.ListArray.from_arrays(bounds, ids)
            if len(bounds) == len(misses) + 1
            else self._encode_each(misses)
        )
        all_stem_ids = pa.concat_arrays([self._stem_ids, encoded])
        if len(self._stems) < _MAX_CACHED_WORDS:
            self._stems, self._stem_ids = (
                pa.concat_arrays([self._stems, misses]),
                all_stem_ids,
            )
        return all_stem_ids.take(cache_indices)


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
