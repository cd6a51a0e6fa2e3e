"""Profitability reports by product, channel, merchant and customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lag,
    lit,
    rank,
    when,
    zeroifnull,
)

from lendlake.functions import first_match
from lendlake.functions.arithmetic import (
    PRECISE_MONEY,
    percent_change,
    ratio,
    rounded_percent_change,
    total,
    truncated_mean,
)
from lendlake.functions.payments import SUCCESS
from lendlake.operators.joins import (
    broadcast_or_sort_merge,
    join_static_dimension,
    join_for_aggregation,
    skew_aware_join,
    hint_sort_merge,
)
from lendlake.operators.ordering import rank_within_groups
from lendlake.operators.picking import get_latest_snapshots
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse


def _rank_descending(value: Column, *partition_cols: str) -> Column:
    return rank().over(Window.partitionBy(*partition_cols).orderBy(value.desc()))


def product_margin_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each product's (commission, operating cost) pairs by total margin, lowest first."""
    warehouse = open_warehouse(spark, source)
    margin = (col("commission") - col("operating_cost")) * count("*")
    price_points = (
        join_static_dimension(
            warehouse.successful_transactions,
            warehouse.products,
            "product_sk",
            "product_name",
        )
        .groupBy("product_name", "commission", "operating_cost")
        .agg(margin.cast(PRECISE_MONEY).alias("margin"))
    )
    return rank_within_groups(
        price_points, "product_name", "margin", "margin_rank"
    ).select(
        "product_name",
        lit(SUCCESS).alias("status"),
        "commission",
        "operating_cost",
        "margin",
        "margin_rank",
    )


def product_margin_rank_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by total margin, highest first."""
    warehouse = open_warehouse(spark, source)
    return (
        join_static_dimension(
            warehouse.successful_transactions,
            warehouse.products,
            "product_sk",
            "product_name",
        )
        .groupBy("product_name")
        .agg(total("commission", PRECISE_MONEY), total("operating_cost", PRECISE_MONEY))
        .withColumn(
            "margin", (col("commission") - col("operating_cost")).cast(PRECISE_MONEY)
        )
        .withColumn("margin_rank", _rank_descending(col("margin")))
    )


def channel_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average margin and count of successful transactions per channel."""
    warehouse = open_warehouse(spark, source)
    channel_totals = warehouse.successful_transactions.groupBy("channel_sk").agg(
        total("margin", PRECISE_MONEY), count("*").alias("txn_count")
    )
    return (
        join_static_dimension(
            channel_totals,
            warehouse.channels,
            "channel_sk",
            "channel_name",
            "channel_type",
        )
        .groupBy("channel_name", "channel_type")
        .agg(
            ratio(F.sum("margin"), F.sum("txn_count")).alias("avg_margin"),
            total("txn_count", "bigint"),
        )
    )


def _aggregate_monthly_commission(warehouse: Warehouse) -> DataFrame:
    transactions = warehouse.dated(
        warehouse.successful_transactions, "cal_year", "cal_month"
    )
    return transactions.groupBy("cal_year", "cal_month").agg(
        total("commission", PRECISE_MONEY)
    )


def commission_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly commission and its growth over the previous month with data, rounded to a whole percent."""
    return (
        _aggregate_monthly_commission(open_warehouse(spark, source))
        .withColumn(
            "prev_commission",
            lag("commission").over(Window.orderBy("cal_year", "cal_month")),
        )
        .withColumn(
            "growth_pct",
            rounded_percent_change("commission", "prev_commission").cast("bigint"),
        )
    )


def commission_growth_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly commission with its year-to-date total and year-over-year growth."""
    ytd_window = Window.partitionBy("cal_year").orderBy("cal_month")
    prior_year_window = (
        Window.partitionBy("cal_month").orderBy("cal_year").rangeBetween(-1, -1)
    )
    return (
        _aggregate_monthly_commission(open_warehouse(spark, source))
        .withColumn(
            "ytd_commission", F.sum("commission").over(ytd_window).cast(PRECISE_MONEY)
        )
        .withColumn(
            "prior_year_commission", F.max("commission").over(prior_year_window)
        )
        .withColumn("growth_pct", percent_change("commission", "prior_year_commission"))
    )


def _compute_lifetime_values(
    warehouse: Warehouse, loans: DataFrame, how: str
) -> DataFrame:
    """Sum commission and the interest on ``loans`` per current customer version, and add the segment average."""
    commission = warehouse.successful_transactions.groupBy("customer_sk").agg(
        total("commission", PRECISE_MONEY)
    )
    interest = loans.groupBy("customer_sk").agg(
        F.sum("accrued_interest").cast(PRECISE_MONEY).alias("interest")
    )
    current_customers = warehouse.current_customers.select("customer_sk", "segment")
    ltv_df = (
        broadcast_or_sort_merge(current_customers)
        .join(
            commission.join(hint_sort_merge(interest), "customer_sk", how),
            "customer_sk",
        )
        .withColumns(
            {"commission": zeroifnull("commission"), "interest": zeroifnull("interest")}
        )
        .withColumn("ltv", (col("commission") + col("interest")).cast(PRECISE_MONEY))
    )
    # A window partitioned by segment would be skewed, putting a large share of all customers in one task.
    segment_averages = ltv_df.groupBy("segment").agg(
        ratio(F.sum("ltv"), count("*")).alias("segment_avg_ltv")
    )
    return skew_aware_join(
        ltv_df,
        segment_averages,
        "segment",
        spread_by="customer_sk",
        skew_of=current_customers,
    )


def customer_ltv(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transacting customer's lifetime value: commission plus accrued interest over all loan snapshots.

    Accrued interest is cumulative, so this overcounts it. :func:`customer_ltv_corrected` does not.
    """
    warehouse = open_warehouse(spark, source)
    return _compute_lifetime_values(warehouse, warehouse.loans, how="left").drop(
        "commission", "interest"
    )


def customer_ltv_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime value, counting each loan's interest once and including customers who only have loans."""
    warehouse = open_warehouse(spark, source)
    return _compute_lifetime_values(
        warehouse, get_latest_snapshots(warehouse.loans), how="full"
    )


def ticket_by_sector_weekday(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return average ticket and volume per merchant sector and weekday, labelling each weekday's ``top_n`` sectors."""
    warehouse = open_warehouse(spark, source)
    weekday_cols = ("weekday_no", "day_name")
    sectors = warehouse.merchants.select("merchant_sk", "sector")
    transactions = warehouse.dated(warehouse.successful_transactions, *weekday_cols)
    totals = (
        join_for_aggregation(
            transactions, sectors, "merchant_sk", weekday_cols, "amount"
        )
        .groupBy("sector", *weekday_cols)
        .agg(total("amount"), F.sum("row_count").alias("txn_count"))
    )
    # Rank on the decimal quotient, because equal averages can differ as doubles.
    avg_ticket = col("amount") / col("txn_count")
    is_top_ticket = col("ticket_rank") <= top_n
    is_top_volume = col("volume_rank") <= top_n
    category_rules = {
        "top_both": is_top_ticket & is_top_volume,
        "high_ticket": is_top_ticket,
        "high_volume": is_top_volume,
    }
    return totals.select(
        "sector",
        "weekday_no",
        "day_name",
        ratio("amount", "txn_count").alias("avg_ticket"),
        "txn_count",
        _rank_descending(avg_ticket, "day_name").alias("ticket_rank"),
        _rank_descending(col("txn_count"), "day_name").alias("volume_rank"),
    ).withColumn("category", first_match(category_rules, otherwise="standard"))


def rate_by_product_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Average annual rate and credit score over snapshots by product and risk level, and rank within each product."""
    warehouse = open_warehouse(spark, source)
    ratings = warehouse.customers.select("customer_sk", "risk_level", "credit_score")
    loans = join_for_aggregation(
        warehouse.loans, ratings, "customer_sk", ["product_sk"], "annual_rate"
    )
    snapshot_count = col("row_count")
    score = col("credit_score")
    totals = (
        join_static_dimension(loans, warehouse.products, "product_sk", "product_name")
        .groupBy("product_name", "risk_level")
        .agg(
            total("annual_rate", PRECISE_MONEY),
            total("row_count", "bigint"),
            truncated_mean(
                F.sum(score * snapshot_count),
                F.sum(when(score.isNotNull(), snapshot_count)),
            ).alias("avg_score"),
        )
    )
    return totals.select(
        "product_name",
        "risk_level",
        ratio("annual_rate", snapshot_count).alias("avg_rate"),
        "avg_score",
        _rank_descending(col("annual_rate") / snapshot_count, "product_name").alias(
            "rate_rank"
        ),
        _rank_descending(col("avg_score"), "product_name").alias("score_rank"),
    )


def mdr_by_sector(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective merchant discount rate (MDR) and the amount-weighted listed rate per sector."""
    warehouse = open_warehouse(spark, source)
    amount, mdr = col("amount"), col("mdr")
    return (
        warehouse.successful_transactions.groupBy("merchant_sk")
        .agg(total("amount"), total("commission", PRECISE_MONEY))
        .join(warehouse.merchants, "merchant_sk")
        .groupBy("sector")
        .agg(
            count_distinct("merchant_id").alias("merchants"),
            total("amount"),
            total("commission", PRECISE_MONEY),
            ratio(F.sum("commission"), F.sum(amount)).alias("effective_mdr"),
            ratio(F.sum(amount * mdr), F.sum(when(mdr.isNotNull(), amount))).alias(
                "listed_mdr"
            ),
        )
    )


def margin_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return margin by customer segment and channel, with subtotals, the grand total and each row's share of it."""
    warehouse = open_warehouse(spark, source)
    segments = warehouse.customers.select("customer_sk", "segment")
    # The cube expands each input row into four, so pre-aggregate the transactions to its finest grain.
    segment_channel_totals = (
        join_for_aggregation(
            warehouse.successful_transactions,
            segments,
            "customer_sk",
            ["channel_sk"],
            "margin",
        )
        .groupBy("segment", "channel_sk")
        .agg(F.sum("row_count").alias("txn_count"), total("margin", PRECISE_MONEY))
    )
    breakdown = lit(["segment_channel", "segment", "channel", "total"])[grouping_id()]
    total_margin = F.max(when(col("breakdown") == "total", col("margin"))).over(
        Window.partitionBy()
    )
    return (
        join_static_dimension(
            segment_channel_totals, warehouse.channels, "channel_sk", "channel_name"
        )
        .cube("segment", "channel_name")
        .agg(
            breakdown.alias("breakdown"),
            total("txn_count", "bigint"),
            total("margin", PRECISE_MONEY),
        )
        .select("breakdown", "segment", "channel_name", "txn_count", "margin")
        .withColumn("margin_share", ratio("margin", total_margin))
    )
