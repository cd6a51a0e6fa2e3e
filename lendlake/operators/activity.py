"""Customer activity aggregations: RFM metrics and reactivations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lag, lit, unix_date

from lendlake.functions.arithmetic import total

REACTIVATION_GAP_DAYS = 90


def rfm_by_version(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per ``customer_sk``. Requires a ``cal_date`` column."""
    return transactions.groupBy("customer_sk").agg(
        datediff(lit(as_of), F.max("cal_date")).alias("recency"),
        count("*").alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def rfm_by_customer(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute recency, frequency and monetary value per ``customer_id``, across all of a customer's versions."""
    return (
        rfm_by_version(transactions, as_of)
        .join(customers.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id")
        .agg(
            F.min("recency").alias("recency"),
            total("frequency", "bigint"),
            total("monetary"),
        )
    )


def build_activity_blocks(
    spans: DataFrame, key: str, min_gap_days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each key's activity to its ``first_day`` and ``last_day`` per block of ``min_gap_days`` days.

    A gap of that length cannot fit inside a block, so every such gap is preserved, while even the most active
    customer is reduced to a few rows per year.
    """
    block = floor(unix_date("first_day") / min_gap_days).alias("_block")
    return (
        spans.groupBy(key, block)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *aggregates,
        )
        .drop("_block")
    )


def find_reactivations(
    blocks: DataFrame, key: str, min_gap_days: int, *columns: Column | str
) -> DataFrame:
    """Find the dates on which a key became active again after a gap of at least ``min_gap_days``.

    :param blocks: the output of :func:`build_activity_blocks`.
    """
    previous_active_date = lag("last_day").over(
        Window.partitionBy(key).orderBy("first_day")
    )
    return blocks.select(
        key,
        col("first_day").alias("reactivated_on"),
        previous_active_date.alias("previous_txn_on"),
        datediff("first_day", previous_active_date).alias("days_inactive"),
        *columns,
    ).filter(col("days_inactive") >= min_gap_days)
