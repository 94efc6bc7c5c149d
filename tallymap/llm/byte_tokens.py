"""Public tokenizers whose tokens spell a text byte for byte, so that each token has a byte range in it."""

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymap.llm.words import byte_lengths

# A byte-level vocabulary writes these bytes as the Latin-1 characters they are, and the others as U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"
# A space after visible ASCII or after U+00C0 to U+07FF, none of which is white space. Words are cut before it.
_WORD_BREAK = re.compile(rb"(?s)([!-~]|[\xc3-\xdf].) ")
_WORDS_PER_CALL = 64
_CALLS_PER_BATCH = 256


class ByteTokenizer:
    """``token_bytes`` by id, and the function that encodes texts which begin with a space."""

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        encode: Callable[[list[str]], list[list[int]]],
    ):
        self._bytes = pa.array(token_bytes, pa.binary())
        self._encode = encode
        self._keeps_words_apart = not any(map(_WORD_BREAK.search, token_bytes))
        self.lengths = byte_lengths(self._bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids that spell a space and then each text; null if the text is null or empty, or they spell another.

        If no token reaches from one word into the next, each distinct word goes through the library only once.
        """
        is_present = byte_lengths(texts) > 0
        spaced = pc.binary_join_element_wise(
            " ", texts.filter(is_present).cast(pa.string()), ""
        )
        ids = (
            self._encode_by_word(spaced)
            if self._keeps_words_apart and len(spaced)
            else self._encode_each(spaced)
        )
        return ids.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [np.empty(0, np.int32)], [0]
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            lists = self._encode(texts[start : start + _CALLS_PER_BATCH].to_pylist())
            ids.append(np.fromiter(chain.from_iterable(lists), np.int32))
            counts += map(len, lists)
        bounds = np.cumsum(counts)
        ids = np.concatenate(ids)
        spelled = pc.binary_join(to_list_array(bounds, self._bytes.take(ids)), b"")
        return to_list_array(
            bounds, ids, pc.not_equal(spelled, texts.cast(pa.binary()))
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        octets, text_bounds = _get_string_buffers(texts)
        spaces = np.flatnonzero(octets == ord(" "))
        is_bound = np.zeros(len(octets) + 1, bool)
        is_bound[spaces[_word_break_mask(octets, spaces)]] = is_bound[text_bounds] = (
            True
        )
        bounds = np.flatnonzero(is_bound).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(octets)
        )
        words = words.dictionary_encode()
        first_words = np.searchsorted(bounds, text_bounds)
        ids = self._encode_words(words.dictionary).take(words.indices)
        is_misspelled = np.logical_or.reduceat(
            np.asarray(ids.is_null()), first_words[:-1]
        )
        return to_list_array(
            ids.offsets.to_numpy()[first_words], ids.values, pa.array(is_misspelled)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Many words go into one call, and their lengths part the tokens. A misspelled call is redone word by word."""
        octets, bounds = _get_string_buffers(words)
        ends_call = ~_word_break_mask(octets, bounds)
        ends_call[::_WORDS_PER_CALL] = ends_call[-1] = True
        calls = np.flatnonzero(ends_call)
        encoded = self._encode_each(pc.binary_join(to_list_array(calls, words), ""))
        is_sound = np.repeat(np.asarray(encoded.is_valid()), np.diff(calls))
        ids = encoded.flatten().to_numpy()
        word_ends = np.cumsum(np.append(0, np.diff(bounds)[is_sound]))
        sound = to_list_array(
            np.searchsorted(np.cumsum(self.lengths[ids]), word_ends, "right"), ids
        )
        places = (
            np.where(is_sound, np.cumsum(is_sound), len(sound) + np.cumsum(~is_sound))
            - 1
        )
        return pa.concat_arrays(
            [sound, self._encode_each(words.filter(~is_sound))]
        ).take(places)


@lru_cache(maxsize=2)
def load_tokenizer(definition: bytes) -> ByteTokenizer:
    """From the content of a byte-level file of the tokenizers library, or of a SentencePiece model.

    Special tokens are not added, and their strings in a text are plain text.
    """
    return (
        _load_byte_level_tokenizer(definition)
        if definition.startswith(b"{")
        else _load_sentencepiece_tokenizer(definition)
    )


def to_list_array(
    bounds: np.ndarray, values: np.ndarray | pa.Array, is_null: pa.Array | None = None
) -> pa.ListArray:
    """The ``values`` from each bound to the next."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values, mask=is_null)


def _load_byte_level_tokenizer(definition: bytes) -> ByteTokenizer:
    # A task has one core, which the library's own threads would only fight over.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    unprintable = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return ByteTokenizer(
        [
            entry.translate(unprintable).encode("latin-1", "replace")
            for entry in entries
        ],
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
    )


def _load_sentencepiece_tokenizer(definition: bytes) -> ByteTokenizer:
    model = SentencePieceProcessor(model_proto=definition)

    def spelling(number: int) -> bytes:
        piece = model.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(number)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    # The model puts the leading space there itself.
    return ByteTokenizer(
        [spelling(number) for number in range(len(model))],
        lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
    )


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a new array of texts, and the offsets at which those begin and end."""
    bounds = np.cumsum(np.append(0, byte_lengths(texts)))
    return np.frombuffer(texts.buffers()[2], np.uint8, bounds[-1]), bounds


def _word_break_mask(octets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a space at each offset would make a ``_WORD_BREAK``."""
    last = octets[offsets - 1]
    lead = octets[offsets - 2]
    return (last >= ord("!")) & (last <= ord("~")) | (lead >= 0xC3) & (lead <= 0xDF)
