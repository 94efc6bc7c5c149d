"""Align the tokens of two tokenizers, A and B, by merging overlapping byte ranges.

Model distillation and label transfer need to know which tokens cover the same text. Tokens from both sides are sorted
by start offset. A *group* ends where a start offset reaches the running maximum of the end offsets, making it the
shortest run of A tokens and B tokens that cover the same bytes. Within a group, each token overlaps the most recent
token from the other side. *Links* are overlaps that satisfy a rule, by default that both tokens share an end offset.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.arrays import slice_by_size
from tallymap.llm.byte_tokens import ByteTokenizer, to_list_array, load_tokenizer
from tallymap.llm.staging import StagedTable, Workspace
from tallymap.llm.words import byte_lengths, slice_batches
from tallymap.operators.joins import lookup_join

# Byte range endpoints that two overlapping tokens must share to be linked.
LINK_RULES = {
    "same_end": ("ends",),
    "same_start": ("starts",),
    "same_range": ("starts", "ends"),
    "overlap": (),
}
_SCHEMA = (
    "doc_id bigint, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, "
    "a_links array<int>, b_links array<int>, id_pairs array<bigint>, listing string"
)
# Separator after an id in ``listing``: within a side, after a group's A side, after its B side, and at the end.
_SEPARATORS = (",", "|", ";", "")
# Encode a whole batch at once to exploit repeated words, but align in smaller chunks to keep the arrays small.
_ALIGN_BYTES = 2**18


class Tokens(NamedTuple):
    """One tokenizer's flattened tokens for a batch of texts. ``bounds`` holds the token offsets of text boundaries."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.ListArray, tokenizer: ByteTokenizer) -> "Tokens":
        ids = id_lists.flatten().to_numpy()
        bounds = id_lists.offsets.to_numpy()
        byte_offsets = np.cumsum(np.append(0, tokenizer.lengths[ids]))
        return cls(ids, byte_offsets[:-1], byte_offsets[1:], bounds - bounds[0])


def align_tokens(
    docs: DataFrame, a_file: str, b_file: str, link_rule: str = "same_end"
) -> DataFrame:
    """Encode each document's full text, prefixed with a space, with both tokenizer files and align the tokens.

    Returns one row per row of ``docs``, with its ``doc_id`` and:

    - ``a_ids`` and ``b_ids``: token ids;
    - ``a_cuts`` and ``b_cuts``: the cumulative token count at the end of each group;
    - ``a_links`` and ``b_links``: the zero-based token positions of each link;
    - ``id_pairs``: each link packed as ``a_id * 2**32 + b_id``;
    - ``listing``: the groups formatted as text, such as ``12,7|301;5|88,9``.

    These are all empty if the text is null or empty, or if either tokenizer cannot encode it losslessly. Null ids and
    duplicate rows are aligned normally, and extra columns are ignored. No shuffle is required.
    """
    shared_endpoints = LINK_RULES[link_rule]
    definitions = docs.sparkSession.sparkContext.broadcast(
        [Path(file).read_bytes() for file in (a_file, b_file)]
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = list(map(load_tokenizer, definitions.value))
        for batch in slice_batches(batches):
            encoded = _empty_if_either_null(
                *(tokenizer.encode(batch["text"]) for tokenizer in tokenizers)
            )
            for chunk in slice_by_size(byte_lengths(batch["text"]), _ALIGN_BYTES):
                a, b = (
                    Tokens.of(id_lists[chunk], tokenizer)
                    for id_lists, tokenizer in zip(encoded, tokenizers)
                )
                columns = _compute_alignment(
                    a,
                    b,
                    shared_endpoints,
                    max(len(tokenizer.lengths) for tokenizer in tokenizers),
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align_batches, _SCHEMA
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate ``aligned`` into a vocabulary mapping: ``(id_pair, a_id, b_id, n_links, is_best)``.

    ``is_best`` marks the most frequently linked A id for each B id, including ties.
    """
    counts = (
        aligned.select(F.explode("id_pairs").alias("id_pair"))
        .groupBy("id_pair")
        .count()
    )
    a_id = F.shiftright("id_pair", 32).cast("int")
    b_id = (F.col("id_pair") % 2**32).cast("int")
    # Each window partition has at most one row per A id.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy(b_id))
    return counts.select("id_pair", a_id, b_id, "count", is_best).toDF(
        "id_pair", "a_id", "b_id", "n_links", "is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``id_pairs`` with ``n_best`` (number of best pairs) and ``count_sum`` (sum of pair counts).

    ``aligned`` is evaluated once, and duplicate rows are counted. Except under the ``overlap`` rule, one linked token
    is a prefix or suffix of the other, so the counts table is bounded by vocabulary size and links are not shuffled.
    """
    row = F.struct("*").dropFields("id_pairs", "n_best", "count_sum").alias("row")
    with Workspace() as workspace:
        staged = workspace.store(
            aligned.select(
                F.monotonically_increasing_id().alias("serial"), row, "id_pairs"
            )
        )
        counts = count_links(staged).select(
            "id_pair", "n_links", "is_best", F.col("n_links").alias("n_rows")
        )
        links = staged.select("serial", F.explode("id_pairs").alias("id_pair"))
        scores = (
            lookup_join(links, counts, ["id_pair"], row_counts="n_rows")
            .groupBy("serial")
            .agg(
                F.count_if("is_best").alias("n_best"),
                F.sum("n_links").alias("count_sum"),
            )
        )
        scored = staged.join(scores.hint("merge"), "serial", "left").fillna(
            0, ["n_best", "count_sum"]
        )
        return StagedTable(scored.select("row.*", "n_best", "count_sum")).rows


def coalesce(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the groups and overlaps of two tokenizations of the same bytes, each as rows of A and B positions.

    Groups are represented by their end positions, after a leading column of zeros. Only the first two tokens of a
    group share a start offset, so every token after the first adds exactly one overlap.
    """
    starts = np.concatenate([a.starts, b.starts])
    ends = np.concatenate([a.ends, b.ends])
    is_b = np.arange(len(starts)) >= len(a.starts)
    order = np.lexsort((is_b, starts))
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    b_offsets = np.cumsum(np.append(0, is_b[order]))
    offsets = np.stack([np.arange(len(is_boundary)) - b_offsets, b_offsets])
    return (
        offsets.take(np.flatnonzero(is_boundary), axis=1),
        offsets.take(np.flatnonzero(~is_boundary) + 1, axis=1) - 1,
    )


def _empty_if_either_null(a: pa.ListArray, b: pa.ListArray) -> list[pa.ListArray]:
    """Return both token id arrays, with empty lists wherever either side is null."""
    indices = pa.array(
        np.arange(len(a)), mask=np.asarray(pc.or_(a.is_null(), b.is_null()))
    )
    return [
        pa.ListArray.from_arrays(masked.offsets, masked.values)
        for masked in (a.take(indices), b.take(indices))
    ]


def _compute_alignment(
    a: Tokens, b: Tokens, shared_endpoints: tuple[str, ...], n_ids: int
) -> dict[str, pa.Array]:
    (a_cuts, b_cuts), links = coalesce(a, b)
    for endpoint in shared_endpoints:
        links = links.compress(
            getattr(a, endpoint)[links[0]] == getattr(b, endpoint)[links[1]], axis=1
        )
    link_bounds = np.searchsorted(links[0], a.bounds)
    split_groups = _make_position_splitter(np.searchsorted(a_cuts, a.bounds))
    split_links = _make_position_splitter(link_bounds)
    return {
        "a_ids": to_list_array(a.bounds, a.ids),
        "b_ids": to_list_array(b.bounds, b.ids),
        "a_cuts": split_groups(a_cuts[1:], a),
        "b_cuts": split_groups(b_cuts[1:], b),
        "a_links": split_links(links[0], a),
        "b_links": split_links(links[1], b),
        "id_pairs": to_list_array(
            link_bounds, a.ids[links[0]].astype(np.int64) << 32 | b.ids[links[1]]
        ),
        "listing": _format_alignments(a, b, a_cuts, b_cuts, n_ids),
    }


def _make_position_splitter(
    bounds: np.ndarray,
) -> Callable[[np.ndarray, Tokens], pa.ListArray]:
    """Return a function that splits token positions at ``bounds`` and makes them relative to each text's start."""

    def split_positions(positions: np.ndarray, tokens: Tokens) -> pa.ListArray:
        return to_list_array(
            bounds,
            (positions - np.repeat(tokens.bounds[:-1], np.diff(bounds))).astype(
                np.int32
            ),
        )

    return split_positions


def _format_alignments(
    a: Tokens, b: Tokens, a_cuts: np.ndarray, b_cuts: np.ndarray, n_ids: int
) -> pa.Array:
    ids, separators = np.zeros((2, len(a.ids) + len(b.ids)), np.int32)
    ids[np.arange(len(a.ids)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b.ids
    bounds = a.bounds + b.bounds
    for separator, ends in enumerate(
        (a_cuts[1:] + b_cuts[:-1], a_cuts[1:] + b_cuts[1:], bounds[bounds > 0]), 1
    ):
        separators[ends - 1] = separator
    return pc.binary_join(
        to_list_array(
            bounds, _build_id_strings(n_ids).take(ids * len(_SEPARATORS) + separators)
        ),
        "",
    )


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        ]
    )
