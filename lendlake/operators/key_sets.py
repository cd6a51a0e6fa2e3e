"""Exact bitmap sets of surrogate keys, compact enough to broadcast when a table of the keys would be too large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    shiftright,
    struct,
)

# Each block is a bitmap of 4,096 consecutive keys. This many blocks take about 35 MB and cover 268 million keys.
MAX_BROADCAST_BLOCKS = 2**16


def _place(key: str) -> tuple[Column, Column, Column]:
    """Return a key's block ID, its word index within the block, and its bit mask within the word."""
    key_value = col(key).cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_value.bitwiseAND(63).cast("int")
    )
    return (
        shiftright(key_value, 12),
        shiftright(key_value, 6).bitwiseAND(63).cast("int"),
        mask,
    )


def build_key_bitmaps(keys_df: DataFrame, key: str) -> DataFrame:
    """Encode the integers in ``key`` as bitmaps, with one row per non-empty block."""
    block_id, word_index, mask = _place(key)
    words_df = (
        keys_df.dropna(subset=key)
        .groupBy(block_id.alias("_block"), word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )
    blocks_df = words_df.groupBy("_block").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("used")
    )
    return blocks_df.selectExpr(
        "_block",
        "transform(sequence(0, 63), word -> try_element_at(used, word)) as _words",
    )


def with_membership(
    df: DataFrame, bitmaps_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether each row's key is in the output of :func:`build_key_bitmaps`.

    The bitmaps are broadcast to avoid shuffling ``df``.
    """
    block_id, word_index, mask = _place(key)
    is_member = col("_words")[word_index].bitwiseAND(mask) != 0
    joined_df = df.join(broadcast(bitmaps_df), block_id == col("_block"), "left")
    return joined_df.withColumn(output_col, is_member.eqNullSafe(True)).drop(
        "_block", "_words"
    )
