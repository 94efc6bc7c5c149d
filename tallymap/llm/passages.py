"""Remove passages that are duplicated anywhere in a corpus, using sharded Aho-Corasick automata.

1. Each sliding window of words has an *anchor* (minimizer), the minimum hash of its n-grams. Identical windows share
   an anchor, so a window whose anchor occurs only once is unique. This step shuffles only hashes.
2. The remaining windows are extracted as excerpts, grouped by anchor and compared word for word to confirm duplicates.
3. Documents are hash-partitioned into shards. Each shard compiles the confirmed passages that can occur in it into
   automata and scans all its documents to locate every occurrence.

No automaton holds the passages of the whole corpus, and hash collisions cannot affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymap.llm.arrays import slice_by_size, run_bounds, splitmix64, rebatch_by_group
from tallymap.llm.staging import StagedTable
from tallymap.llm.words import Words, byte_lengths, slice_batches, split_words
from tallymap.operators.joins import lookup_join

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_BYTES = 2**20
# Anchors that occur more often than this have their windows split across several groups to limit skew.
GROUP_EXCERPTS = 4096
# An automaton uses about 60 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 2**20
_EXCERPT_WINDOWS = 64

_EXCERPT_SCHEMA = pa.schema(
    {"group": pa.int64(), "salt": pa.int64(), "text": pa.string(), "shard": pa.int64()}
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_recurring_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    group_excerpts: int = GROUP_EXCERPTS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window_words`` consecutive words that occurs more than once in the corpus.

    Duplicates within a document count, and all occurrences are removed. Returns one row per row of ``docs``, with
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end exclusive), and ``text``,
    the remaining words joined by single spaces.

    Null or blank text has no words, and text shorter than a window keeps all its words. Repeated rows count as
    duplicates. Null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    windows = _Windows(window_words)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    doc_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    shard = F.pmod(doc_hash, F.lit(math.ceil(n_bytes / shard_bytes)))
    sharded = docs.select(shard.alias("shard"), F.col("doc_id").cast("bigint"), "text")
    passages = _find_recurring_passages(sharded.drop("doc_id"), windows, group_excerpts)

    def remove_passages(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        return _clean_shard(
            shard_docs, pc.unique(shard_passages["passage"]), automaton_bytes
        )

    by_shard = sharded.groupBy("shard").cogroup(passages.groupBy("for_shard"))
    return by_shard.applyInArrow(remove_passages, from_arrow_schema(_CLEANED_SCHEMA))


def _find_recurring_passages(
    sharded: DataFrame, windows: "_Windows", group_excerpts: int
) -> DataFrame:
    """Return ``(for_shard, passage)`` rows that cover all of a shard's duplicate windows and contain no unique ones."""
    anchors = StagedTable(
        sharded.mapInArrow(
            windows.count_anchors, "shard bigint, anchor bigint, count bigint"
        )
    )
    totals = (
        anchors.rows.groupBy("anchor")
        .agg(F.sum("count").alias("total"))
        .where(F.col("total") > 1)
    )
    # When an anchor is split across groups, each window of an occurrence can become a separate excerpt.
    n_excerpts = F.when(
        F.col("total") > group_excerpts, F.col("total") * windows.n_phrases
    ).otherwise(F.col("total"))
    recurring_anchors = totals.select(
        "anchor", F.ceil(n_excerpts / group_excerpts).alias("n_groups")
    )
    shard_anchors = lookup_join(
        anchors.rows.drop("count"), recurring_anchors, ["anchor"]
    )

    by_shard = sharded.groupBy("shard").cogroup(shard_anchors.groupBy("shard"))
    candidates = by_shard.applyInArrow(
        lambda docs, lookup: windows.cut_excerpts(docs, lookup),
        from_arrow_schema(_EXCERPT_SCHEMA),
    )
    # Salting bounds the size of the shard list, even for an excerpt that appears in every shard.
    excerpts = StagedTable(
        candidates.groupBy("group", "salt", "text").agg(
            F.count("*").alias("copies"), F.collect_set("shard").alias("shards")
        )
    ).rows
    anchors.discard()

    exact_duplicates = excerpts.where(F.col("copies") > 1).select(
        F.explode("shards"), "text"
    )
    to_compare = excerpts.select(
        "group", "text", "copies", F.col("shards")[0].alias("shard")
    )
    by_group = to_compare.repartition("group").sortWithinPartitions("group")
    return by_group.mapInArrow(
        windows.confirm, "for_shard bigint, passage string"
    ).union(exact_duplicates)


@dataclass(frozen=True)
class _Windows:
    """Operations on sliding windows of ``width`` words."""

    width: int

    @property
    def _phrase_words(self) -> int:
        return min(ANCHOR_WORDS, self.width)

    @property
    def n_phrases(self) -> int:
        return self.width - self._phrase_words + 1

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count, per shard and anchor, the positions where an n-gram is the anchor of at least one window."""
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            hashes = self._phrase_hashes(words)
            starts = words.window_starts(self.width)
            anchors = np.zeros(len(hashes), np.int64)
            anchors[starts] = _sliding_extreme(np.minimum, hashes, self.n_phrases)[
                starts
            ]
            max_covering_anchor = _sliding_extreme(
                np.maximum, anchors[::-1], self.n_phrases
            )[::-1]
            positions = np.flatnonzero(max_covering_anchor == hashes)
            shards = batch["shard"].take(
                np.searchsorted(words.offsets, positions, "right") - 1
            )
            occurrences = pa.table({"shard": shards, "anchor": hashes[positions]})
            counts = occurrences.group_by(
                ["shard", "anchor"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns(
                {"count_all": "count"}
            ).combine_chunks().to_batches()

    def cut_excerpts(self, docs: pa.Table, shard_anchors: pa.Table) -> pa.Table:
        """Extract runs of consecutive windows that share a recurring anchor and fall in the same group."""
        if not shard_anchors.num_rows:
            return _EXCERPT_SCHEMA.empty_table()
        words = Words.of(docs["text"].combine_chunks())
        hashes = self._phrase_hashes(words)
        starts = words.window_starts(self.width)
        anchors, first_idx = np.unique(
            shard_anchors["anchor"].to_numpy(), return_index=True
        )
        anchor_idx = pd.Index(anchors).get_indexer(
            _sliding_extreme(np.minimum, hashes, self.n_phrases)[starts]
        )
        starts = starts[anchor_idx >= 0]
        anchor_idx = anchor_idx[anchor_idx >= 0]

        n_groups = shard_anchors["n_groups"].to_numpy()[first_idx][anchor_idx]
        prefix_sums = np.append(0, np.cumsum(hashes))
        groups = (
            anchors[anchor_idx]
            + (prefix_sums[starts + self.n_phrases] - prefix_sums[starts]) % n_groups
        )
        runs = run_bounds(
            groups, starts - np.arange(len(starts)), words.text_of_word()[starts]
        )
        offset_in_run = np.arange(len(starts)) - np.repeat(runs[:-1], np.diff(runs))
        first_windows = np.flatnonzero(offset_in_run % _EXCERPT_WINDOWS == 0)
        texts = words.phrases(
            starts[first_windows],
            np.diff(first_windows, append=len(starts)) + self.width - 1,
        )
        shard = np.full(len(first_windows), docs["shard"][0].as_py())
        return pa.table(
            [groups[first_windows], shard % n_groups[first_windows], texts, shard],
            schema=_EXCERPT_SCHEMA,
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the maximal runs of duplicate windows in each excerpt that has no exact duplicate."""
        for batch in rebatch_by_group(batches, ["group"]):
            words = Words.of(batch["text"])
            starts = words.window_starts(self.width)
            excerpt_idx = words.text_of_word()[starts]
            copies = batch["copies"].to_numpy()[excerpt_idx]
            buffer = pa.py_buffer(sliding_window_view(words.ids, self.width)[starts])
            windows = pa.Array.from_buffers(
                pa.binary(self.width * words.ids.itemsize), len(starts), [None, buffer]
            )
            window_ids = windows.dictionary_encode().indices.to_numpy()
            duplicate_idx = np.flatnonzero(
                (np.bincount(window_ids, copies)[window_ids] > 1) & (copies == 1)
            )
            bounds = run_bounds(
                starts[duplicate_idx] - np.arange(len(duplicate_idx)),
                excerpt_idx[duplicate_idx],
            )
            first_windows = duplicate_idx[bounds[:-1]]
            passages = words.phrases(
                starts[first_windows], np.diff(bounds) + self.width - 1
            )
            yield pa.record_batch(
                {
                    "for_shard": batch["shard"].take(excerpt_idx[first_windows]),
                    "passage": passages,
                }
            )

    def _phrase_hashes(self, words: Words) -> np.ndarray:
        """Return a non-negative hash of the n-gram starting at each word."""
        word_hashes = np.append(
            words.hashes()[words.ids], np.zeros(self._phrase_words, np.uint64)
        )
        ngram_hashes = np.zeros(len(words.ids), np.uint64)
        for offset in range(self._phrase_words):
            ngram_hashes *= np.uint64(0x100000001B3)
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return (splitmix64(ngram_hashes) >> 1).view(np.int64)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of the ``width`` values starting at each position, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.concatenate(
            [reducer(values[:-step], values[step:]), values[-step:]]
        )
        covered += step
    return values


def _clean_shard(docs: pa.Table, passages: pa.Array, automaton_bytes: int) -> pa.Table:
    """Remove ``passages`` from ``docs`` using Aho-Corasick. Both are space-padded so that only whole words match."""
    normalized = pc.binary_join(
        split_words(docs["text"].combine_chunks().cast(pa.string())), " "
    )
    texts = [f" {text} " if text else " " for text in normalized.to_pylist()]
    matches = [[] for _ in texts]
    for chunk in slice_by_size(byte_lengths(passages), automaton_bytes):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages[chunk].to_pylist():
            automaton.add_word(f" {passage} ")
        automaton.make_automaton()
        for text, doc_matches in zip(texts, matches):
            doc_matches += (
                (end - length + 1, end) for end, length in automaton.iter(text)
            )
    columns = zip(*map(_remove_matches, texts, matches))
    return pa.table([docs["doc_id"], *map(list, columns)], schema=_CLEANED_SCHEMA)


def _remove_matches(
    text: str, matches: list[tuple[int, int]]
) -> tuple[int, int, list[dict], str]:
    """Remove the matched spans from ``text``. Words must be space-padded, and spans must start and end on a space."""
    segments, removed, cursor, n_words = [], [], 0, 0
    for start, end in sorted(matches):
        if start > cursor or not removed:
            segments.append(text[cursor:start])
            n_words += segments[-1].count(" ")
            removed.append({"start": n_words})
            cursor = start
        n_words += text.count(" ", cursor, end)
        removed[-1]["end"] = n_words
        cursor = max(cursor, end)
    segments.append(text[cursor:-1])
    n_removed = sum(span["end"] - span["start"] for span in removed)
    return n_words + segments[-1].count(" "), n_removed, removed, "".join(segments)[1:]
