"""Join strategies for skewed keys and tables that do not fit in memory.

Three session settings tune these joins. They affect only the execution strategy, never the result.

``spark.lendlake.broadcastBytes``
    A join side is broadcast only if both its estimated size and its row count times 64 bytes are within this limit.
``spark.lendlake.hotKeyRows``
    A key with more rows than this is split across multiple tasks.
``spark.lendlake.bloomWords``
    The maximum number of 64-bit words in a broadcast Bloom filter. Each word supports about eight keys.
"""

import math
from collections.abc import Hashable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

BROADCAST_BYTES = 10 * 2**20
HOT_KEY_ROWS = 100_000
BLOOM_FILTER_WORDS = 2**21

# Approximate minimum size of a row in a broadcast hash table, regardless of on-disk compression.
_MIN_ROW_BYTES = 64
# Only this many of the most frequent keys are salted. Any other key holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Key counts are estimated from a sample sized to include this many rows of the smallest hot key.
_SAMPLED_ROWS = 500


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(f"spark.lendlake.{name}", str(default)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is known to fit in each executor's memory. An unknown size is treated as too large.

    Spark's size estimate is based on compressed files, which can expand 30x in memory, so the row count is also
    checked unless the estimate is far below the limit.
    """
    max_bytes = _get_int_conf(df, "broadcastBytes", BROADCAST_BYTES)
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes * 10 <= max_bytes or (
        size_bytes <= max_bytes and df.count() * _MIN_ROW_BYTES <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that Spark does not broadcast a large table whose files compress well."""
    return df.hint("merge")


def broadcast_or_sort_merge(df: DataFrame) -> DataFrame:
    """Broadcast a growing table if small enough; otherwise hint a sort-merge join to prevent an auto-broadcast."""
    return broadcast(df) if is_broadcastable(df) else hint_sort_merge(df)


def join_static_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    *columns: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``columns`` from a static dimension, such as the calendar or channels."""
    return df.join(broadcast_if_small(dimension_df.select(key, *columns)), key, how)


def join_for_aggregation(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    group_by: Sequence[str],
    *measures: str,
) -> DataFrame:
    """Join a growing dimension ahead of summing ``measures``. Sum the added ``row_count`` column to count rows.

    A small dimension is broadcast. Otherwise the rows are pre-aggregated by ``key`` and ``group_by`` to reduce the
    shuffle and remove skew from hot keys.
    """
    if is_broadcastable(dimension_df):
        return df.select(key, *group_by, *measures, lit(1).alias("row_count")).join(
            broadcast(dimension_df), key
        )
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        df.groupBy(key, *group_by)
        .agg(*sums, F.count("*").alias("row_count"))
        .join(hint_sort_merge(dimension_df), key)
    )


class HotKeys:
    """Key values with too many rows for one task, and the number of salt buckets each one needs.

    Row counts are estimated from a sample. They affect only which task handles a row, never the result.
    """

    def __init__(self, df: DataFrame, key: str):
        rows_per_task = _get_int_conf(df, "hotKeyRows", HOT_KEY_ROWS)
        samples_per_bucket = min(rows_per_task, _SAMPLED_ROWS)
        counts_df = (
            df.select(key)
            .sample(samples_per_bucket / rows_per_task, seed=0)
            .groupBy(key)
            .count()
        )
        top_keys = (
            counts_df.filter(col("count") > samples_per_bucket)
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
            .collect()
        )
        self._pieces: dict[Hashable, int] = {
            value: math.ceil(count / samples_per_bucket) for value, count in top_keys
        }
        self._null_pieces = self._pieces.pop(None, 1)

    def __bool__(self) -> bool:
        return bool(self._pieces) or self._null_pieces > 1

    def pieces(self, key: Column) -> Column:
        """Return the number of salt buckets for ``key``, or 1 if it is not a hot key."""
        num_buckets = when(key.isNull(), self._null_pieces)
        if self._pieces:
            buckets_by_key = create_map(
                *(lit(item) for pair in self._pieces.items() for item in pair)
            )
            num_buckets = num_buckets.when(
                key.isin(list(self._pieces)), buckets_by_key[key]
            )
        return num_buckets.otherwise(1)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    skew_of: DataFrame | None = None,
    where: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Perform a many-to-one join of ``df`` to ``lookup_df``, handling large lookup tables and skewed join keys.

    A small lookup table is broadcast. Otherwise hot keys are salted, and only the lookup rows for those keys are
    replicated.

    :param spread_by: a column that varies within a key. The salt is its hash, so task retries are deterministic.
    :param skew_of: the stored table that ``df`` was derived from, used to detect hot keys more cheaply.
    :param where: an additional join condition.
    """
    lookup_df = lookup_df.withColumnRenamed(key, "_match")
    condition = col(key) == col("_match")
    if where is not None:
        condition &= where
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), condition, how).drop("_match")
    if hot_keys := HotKeys(df if skew_of is None else skew_of, key):
        df = df.withColumn("_salt", pmod(F.hash(spread_by), hot_keys.pieces(col(key))))
        lookup_df = lookup_df.withColumn(
            "_copy", explode(sequence(lit(0), hot_keys.pieces(col("_match")) - 1))
        )
        condition &= col("_salt") == col("_copy")
    return df.join(hint_sort_merge(lookup_df), condition, how).drop(
        "_match", "_salt", "_copy"
    )


def _bloom_probe(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its four hash bits within that word."""
    key_hash = xxhash64(key)
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(4)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return shiftrightunsigned(key_hash, 24) % num_words, reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _split_by_bloom_filter(
    stored: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into possible matches and definite non-matches using a Bloom filter built on ``_wanted``."""
    num_words = _get_int_conf(stored, "bloomWords", BLOOM_FILTER_WORDS)
    word_index, mask = _bloom_probe(col("_wanted"), num_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_probe(col(key), num_words)
    may_match = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    candidates_df, unmatched_df = (
        stored.join(broadcast(bloom_df), may_match, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def _prepare_filter_keys(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Select the keys of ``delivery`` as ``_wanted``, cast to the stored type so that equal keys hash identically."""
    return delivery.select(col(key).cast(stored.schema[key].dataType).alias("_wanted"))


def narrowed_to(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` by the keys in ``delivery`` during the scan, to reduce the shuffle in a later join.

    Non-matching rows may remain: this only speeds up a join on ``key``. Use :func:`semi_join` for an exact filter.
    A small key set is broadcast directly, and a large one is reduced to a Bloom filter of bounded size.
    """
    if is_broadcastable(stored):
        return stored
    keys_df = _prepare_filter_keys(stored, delivery, key)
    if is_broadcastable(keys_df):
        return stored.join(
            broadcast(keys_df), col(key) == keys_df["_wanted"], "left_semi"
        )
    return _split_by_bloom_filter(stored, keys_df, key)[0]


def semi_join(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of ``stored`` whose key is in ``delivery``."""
    keys_df = delivery.select(key)
    if is_broadcastable(keys_df):
        return stored.join(broadcast(keys_df), key, "left_semi")
    return narrowed_to(stored, keys_df, key).join(keys_df.distinct(), key, "left_semi")


def exclude_keys(stored: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``stored`` against ``excluded_df`` on ``key``. Optimized for the case where most rows are kept.

    A small key set is broadcast. Otherwise ``stored`` is scanned twice, and only the rows that a Bloom filter flags as
    possible matches are shuffled. The result is exact in both cases.
    """
    keys_df = _prepare_filter_keys(stored, excluded_df, key)
    condition = col(key) == col("_wanted")
    if is_broadcastable(keys_df):
        return stored.join(broadcast(keys_df), condition, "left_anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(stored, keys_df, key)
    return unmatched_df.union(
        candidates_df.join(keys_df.distinct(), condition, "left_anti")
    )


def filter_new_rows(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not already in ``stored``."""
    return df.join(
        narrowed_to(stored.select(key), df, key).distinct(), key, "left_anti"
    )
