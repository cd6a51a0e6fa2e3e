"""Deduplicate to one row per key.

Spark plans a filter on ``row_number() = 1`` as a window group limit both before and after the shuffle. Each task
therefore emits one row per key, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

# Chronological order of a loan's snapshots. Ties on the same day are broken by load order.
SNAPSHOT_ORDER = ("date_sk", "snapshot_sk")


def _get_first_per_key(
    frame: DataFrame, keys: Sequence[str], sort_columns: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
    return (
        frame.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Tied rows must be exact duplicates."""
    return _get_first_per_key(frame, keys, [desc(name) for name in order])


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Tied rows must be exact duplicates."""
    return _get_first_per_key(frame, keys, [asc(name) for name in order])


def get_latest_snapshots(loans_df: DataFrame) -> DataFrame:
    """Return the latest snapshot of each loan."""
    return last_per_key(loans_df, ["loan_id"], SNAPSHOT_ORDER)


def get_latest_messages(payment_feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each payment, dropping duplicates and superseded messages."""
    return last_per_key(payment_feed_df, ["txn_id"], ["message_id"])


def get_earliest_snapshots(loans_df: DataFrame) -> DataFrame:
    """Return the earliest snapshot of each loan."""
    return first_per_key(loans_df, ["loan_id"], SNAPSHOT_ORDER)
