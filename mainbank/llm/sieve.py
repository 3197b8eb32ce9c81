"""A bitmap-filtered left join that avoids shuffling most unmatched rows, which matters when they contain full texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from mainbank.operators.combine import union_by_name


def bitmap_filtered_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_words: int = 1 << 20
) -> DataFrame:
    """Compute ``left.join(right, keys, "left")``. ``right`` is read more than once, so it should be materialized.

    Broadcasts a bitmap of the right side's join key hashes, at most ``n_words`` rows of 64 bits, and joins only the
    left rows whose bit is set. Falls back to a plain join when there are enough keys to saturate the bitmap.
    """
    if right.count() > 64 * n_words:
        return left.join(right, list(keys), "left")
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 6) % n_words
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", expr("1L"), bit_index)
    bitmap = right.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))

    with_bitmap = left.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) != 0
    candidates, unmatched = (
        with_bitmap.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    return union_by_name([candidates.join(right, list(keys), "left"), unmatched])
