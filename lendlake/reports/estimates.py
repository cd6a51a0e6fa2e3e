"""Approximate reports that use mergeable sketches where an exact result would require a sort or a large shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from lendlake.functions.dates import REPORTING_DATE
from lendlake.operators.activity import rfm_by_customer
from lendlake.operators.joins import join_static_dimension, join_for_aggregation
from lendlake.runtime import checkpoint
from lendlake.sources.warehouse import Source, open_warehouse

RESPONSE_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def approx_active_customers(
    spark: SparkSession, source: Source, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct paying customers per month, over a rolling three calendar months, and to date.

    One HyperLogLog sketch is built per month and merged for the longer periods. Its standard error is
    ``1.04 / sqrt(2 ** sketch_bits)``, which is 0.6% by default.
    """
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.dated(
        warehouse.successful_transactions, "cal_year", "cal_month"
    )
    customers = warehouse.customers.select(
        "customer_sk", xxhash64("customer_id").alias("customer")
    )
    monthly_sketches = (
        join_for_aggregation(
            transactions, customers, "customer_sk", ["cal_year", "cal_month"]
        )
        .groupBy("cal_year", "cal_month")
        .agg(
            F.sum("row_count").alias("txn_count"),
            hll_sketch_agg("customer", sketch_bits).alias("sketch"),
        )
    )
    month_window = Window.orderBy(col("cal_year") * 12 + col("cal_month"))
    return monthly_sketches.select(
        "cal_year",
        "cal_month",
        "txn_count",
        hll_sketch_estimate("sketch").alias("active_month"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(month_window.rangeBetween(-2, 0))
        ).alias("active_3_months"),
        hll_sketch_estimate(hll_union_agg("sketch").over(month_window)).alias(
            "active_to_date"
        ),
    )


def approx_response_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Estimate median and tail response times per channel and month, with a rank error of at most ``1 / accuracy``."""
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.dated(
        warehouse.transactions.filter(col("response_ms").isNotNull()),
        "cal_year",
        "cal_month",
    )
    percentiles = percentile_approx(
        "response_ms", list(RESPONSE_PERCENTILES.values()), accuracy
    )
    return (
        join_static_dimension(
            transactions, warehouse.channels, "channel_sk", "channel_id"
        )
        .groupBy("channel_id", "cal_year", "cal_month")
        .agg(
            count("*").alias("txn_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(RESPONSE_PERCENTILES)
            ),
        )
    )


def approx_rfm_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_DATE,
    accuracy: int = 2_000,
) -> DataFrame:
    """Score customers from 1 (best) to 3 using approximate tercile boundaries, so equal values get the same score."""
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.dated(warehouse.successful_transactions, "cal_date")
    customers = checkpoint(rfm_by_customer(transactions, warehouse.customers, as_of))
    sort_keys = {
        "r_score": col("recency").cast("double"),
        "f_score": -col("frequency").cast("double"),
        "m_score": -col("monetary").cast("double"),
    }
    bounds = customers.agg(
        *(
            percentile_approx(value, [1 / 3, 2 / 3], accuracy).alias(name)
            for name, value in sort_keys.items()
        )
    ).first()

    def tercile_score(name: str) -> Column:
        return sum(
            ((sort_keys[name] > bound).cast("int") for bound in bounds[name] or ()),
            lit(1),
        )

    return customers.withColumns({name: tercile_score(name) for name in sort_keys})
