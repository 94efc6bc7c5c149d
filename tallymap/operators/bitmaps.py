"""Evaluate many equality filters against a row at once, using one bit per filter."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
Bitmap = list[Column]


def build_filter_bitmap(
    value: Column, filter_values: Sequence[int | str | None]
) -> Bitmap:
    """Return the words of a bitmap in which bit ``n`` is set if ``filter_values[n]`` is None or equals ``value``."""
    words = []
    for start in range(0, max(len(filter_values), 1), WORD_BITS):
        masks = Counter()
        for bit, filter_value in enumerate(filter_values[start : start + WORD_BITS]):
            masks[filter_value] += -(2**bit) if bit == WORD_BITS - 1 else 2**bit
        word = F.lit(masks.pop(None, 0)).cast("bigint")
        if masks:
            schema = f"struct<key: {'string' if isinstance(next(iter(masks)), str) else 'int'}, mask: bigint>"
            entries = F.lit(
                json.dumps([{"key": key, "mask": mask} for key, mask in masks.items()])
            )
            word = word.bitwiseOR(
                F.zeroifnull(
                    F.map_from_entries(F.from_json(entries, f"array<{schema}>"))[value]
                )
            )
        words.append(word)
    return words


def intersection(first: Bitmap, *others: Bitmap) -> Bitmap:
    for other in others:
        first = [word.bitwiseAND(other_word) for word, other_word in zip(first, other)]
    return first


def has_bits(bitmap: Bitmap) -> Column:
    return F.greatest(F.lit(False), *(word != 0 for word in bitmap))


def explode_bits(df: DataFrame, bitmap: Bitmap, bit_col: str) -> DataFrame:
    """Explode each row into one row per set bit in ``bitmap``, with the bit index in ``bit_col``.

    Rows are generated only for set bits, by rank within the word. A binary search on popcounts then locates each bit.
    """
    word = F.col("_word")
    rank = F.col("_rank")
    bit = F.col(bit_col)
    words = df.select(
        "*", F.posexplode(F.array(*bitmap)).alias("_index", "_word")
    ).where(word != 0)
    bits = words.withColumn(
        "_rank", F.explode(F.sequence(F.lit(1), F.bit_count(word)))
    ).withColumn(bit_col, F.lit(0))
    for step in (32, 16, 8, 4, 2, 1):
        n_set_below = F.bit_count(
            F.call_function("shiftleft", word, WORD_BITS - step - bit)
        )
        bits = bits.withColumn(
            bit_col, bit + F.when(n_set_below < rank, step).otherwise(0)
        )
    return bits.withColumn(bit_col, F.col("_index") * WORD_BITS + bit).drop(
        "_index", "_word", "_rank"
    )
