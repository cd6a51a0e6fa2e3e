"""Loan portfolio reports: defaults, concentration, provisions, state transitions and effective rates."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    first,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lendlake.functions.arithmetic import ratio, share_of_total, total
from lendlake.functions.credit import PERIOD_DAYS, WRITTEN_OFF
from lendlake.functions.dates import month_label, month_number, month_start
from lendlake.operators.joins import join_static_dimension
from lendlake.operators.loans import with_implied_rate
from lendlake.operators.picking import (
    SNAPSHOT_ORDER,
    last_per_key,
    get_latest_snapshots,
)
from lendlake.runtime import create_small_df
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse

_PORTFOLIO_MONEY_TYPE = "decimal(28,2)"


def default_rate_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the default rate and written-off balance by customer segment at loan origination."""
    warehouse = open_warehouse(spark, source)
    sort_key = struct(*SNAPSHOT_ORDER)
    totals_by_version = (
        warehouse.loans.groupBy("loan_id")
        .agg(
            min_by("customer_sk", sort_key).alias("customer_sk"),
            min_by("principal", sort_key).alias("principal"),
            min_by("balance", when(col("is_written_off"), sort_key)).alias(
                "lost_balance"
            ),
        )
        .groupBy("customer_sk")
        .agg(
            F.count("*").alias("total_loans"),
            F.count("lost_balance").alias("defaulted_loans"),
            total("principal"),
            F.sum(zeroifnull("lost_balance")).alias("lost_balance"),
        )
    )
    return (
        totals_by_version.join(
            warehouse.customers.select("customer_sk", "segment"), "customer_sk"
        )
        .groupBy("segment")
        .agg(
            total("total_loans", "bigint"),
            total("defaulted_loans", "bigint"),
            total("principal"),
            total("lost_balance"),
        )
        .withColumn("default_rate", ratio("defaulted_loans", "total_loans"))
    )


def risk_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the outstanding and overdue balances of open loans by product and channel."""
    warehouse = open_warehouse(spark, source)
    loans = get_latest_snapshots(warehouse.loans).filter(
        (col("balance") > 0) & ~col("is_written_off")
    )
    loans = join_static_dimension(
        loans, warehouse.products, "product_sk", "product_name"
    )
    loans = join_static_dimension(
        loans, warehouse.channels, "channel_sk", "channel_name"
    )
    return (
        loans.groupBy("product_name", "channel_name")
        .agg(F.count("*").alias("open_loans"), total("balance"), total("overdue"))
        .withColumns(
            {
                "balance_share": share_of_total("balance"),
                "overdue_share": share_of_total("overdue"),
            }
        )
    )


def monthly_provisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return balances and required provisions by month and stored state, using each loan's last snapshot per month."""
    warehouse = open_warehouse(spark, source)
    snapshots = warehouse.dated(warehouse.loans, "cal_date", "cal_year", "cal_month")
    totals = (
        last_per_key(
            snapshots, ["loan_id", "cal_year", "cal_month"], ["cal_date", "snapshot_sk"]
        )
        .groupBy("cal_year", "cal_month", "state_sk")
        .agg(F.count("*").alias("loan_count"), total("balance"), total("overdue"))
    )
    state_columns = ("state_id", "regulatory_category", "provision_rate")
    return join_static_dimension(
        totals, warehouse.loan_states, "state_sk", *state_columns
    ).select(
        "cal_year",
        "cal_month",
        "state_id",
        "regulatory_category",
        "loan_count",
        "balance",
        "overdue",
        zeroifnull(col("balance") * col("provision_rate"))
        .cast("decimal(30,6)")
        .alias("provision"),
    )


def _build_state_transitions(warehouse: Warehouse) -> DataFrame:
    """Return snapshots whose next snapshot is exactly one period later, with ``from_state`` and ``to_state``.

    Snapshots are first deduplicated to one per loan and day, so the calendar length bounds each window partition.
    """
    snapshots = warehouse.dated(
        join_static_dimension(warehouse.loans, warehouse.loan_states, "state_sk"),
        "cal_date",
    )
    daily_snapshots = last_per_key(snapshots, ["loan_id", "cal_date"], ["snapshot_sk"])
    loan_window = Window.partitionBy("loan_id").orderBy("cal_date")
    return (
        join_static_dimension(
            daily_snapshots,
            warehouse.loan_states,
            "state_sk",
            col("state_id").alias("from_state"),
        )
        .withColumns(
            {
                "to_state": lead("from_state").over(loan_window),
                "next_day": lead("cal_date").over(loan_window),
            }
        )
        .filter(datediff("next_day", "cal_date") == PERIOD_DAYS)
    )


def loan_state_roll_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly roll rates: the distribution of loan states 30 days later for each starting state."""
    warehouse = open_warehouse(spark, source)
    group_keys = ("cal_year", "cal_quarter", "from_state")
    return (
        warehouse.dated(_build_state_transitions(warehouse), "cal_year", "cal_quarter")
        .groupBy(*group_keys, "to_state")
        .agg(F.count("*").alias("transitions"), total("balance"))
        .withColumn("roll_rate", share_of_total("transitions", *group_keys))
    )


def _solve_write_off_probabilities(
    transition_counts: Mapping[tuple[str, str], int],
) -> dict[str, float]:
    """Solve the absorbing Markov chain, excluding states that cannot reach a write-off to avoid a singular matrix."""
    states = [WRITTEN_OFF]
    while predecessors := {
        origin
        for origin, target in transition_counts
        if target in states and origin not in states
    }:
        states += sorted(predecessors)
    count_matrix = np.array(
        [
            [transition_counts.get((origin, target), 0) for target in states]
            for origin in states
        ]
    )
    outgoing = np.array(
        [
            sum(
                count
                for (origin, _), count in transition_counts.items()
                if origin == state
            )
            for state in states
        ]
    )
    identity = np.eye(len(states))
    probabilities = np.linalg.solve(
        identity - count_matrix / np.maximum(outgoing, 1)[:, None], identity[0]
    )
    return dict(zip(states, probabilities.clip(0, 1).tolist())) | {WRITTEN_OFF: 1.0}


def lifetime_write_off_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that a loan in each state is eventually written off, using historical transition rates.

    Transitions are counted in Spark. Only the count matrix, one cell per pair of catalog states, is collected.
    """
    warehouse = open_warehouse(spark, source)
    counts_df = (
        _build_state_transitions(warehouse)
        .groupBy(col("from_state").alias("state_id"), "to_state")
        .count()
    )
    count_rows = (
        warehouse.loan_states.select("state_id", "is_final")
        .join(counts_df, "state_id", "left")
        .collect()
    )

    totals_by_state = dict.fromkeys((row.state_id for row in count_rows), 0)
    transition_counts = {}
    for state, is_final, target, count in count_rows:
        totals_by_state[state] += count or 0
        if count and not is_final and state != WRITTEN_OFF:
            transition_counts[state, target] = count
    probabilities = _solve_write_off_probabilities(transition_counts)
    rows = [
        (state, count, probabilities.get(state, 0.0))
        for state, count in totals_by_state.items()
    ]
    return create_small_df(
        spark, rows, "state_id string, transitions bigint, write_off_probability double"
    )


def _has_implied_rate() -> Column:
    """Return whether a loan bears interest and its installments sum to more than its principal."""
    count = col("installments_total")
    principal = col("principal")
    return (
        (col("annual_rate") > 0)
        & (principal > 0)
        & (count > 0)
        & (count * col("installment") > principal)
    )


def loan_effective_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each interest-bearing loan's effective rate, including fees, alongside its stated rate."""
    loans = get_latest_snapshots(open_warehouse(spark, source).loans).filter(
        _has_implied_rate()
    )
    return with_implied_rate(loans).select(
        "loan_id", "product_sk", "annual_rate", "monthly_rate", "effective_annual_rate"
    )


def effective_rate_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's average effective rate with its average stated rate and its reference rate.

    Each loan is counted once, at its latest snapshot. Both averages are weighted by principal and include only loans
    with an implied rate.
    """
    warehouse = open_warehouse(spark, source)
    loans = get_latest_snapshots(warehouse.loans).withColumn(
        "principal", when(_has_implied_rate(), col("principal"))
    )

    def weighted_mean(rate_column: str) -> Column:
        return ratio(F.sum(col("principal") * col(rate_column)), F.sum("principal"))

    rates = (
        with_implied_rate(loans)
        .groupBy("product_sk")
        .agg(
            F.count("*").alias("loan_count"),
            F.count("principal").alias("rated_loans"),
            zeroifnull(F.sum("principal"))
            .cast(_PORTFOLIO_MONEY_TYPE)
            .alias("rated_principal"),
            weighted_mean("annual_rate").alias("stated_rate"),
            weighted_mean("effective_annual_rate").alias("effective_rate"),
        )
    )
    product_columns = ("product_sk", "product_name", "reference_rate")
    return join_static_dimension(rates, warehouse.products, *product_columns).select(
        *product_columns, *rates.columns[1:]
    )


def _build_portfolio_movements(warehouse: Warehouse) -> DataFrame:
    """Compute per-snapshot deltas, attributed to each loan's original product. Snapshots after a write-off are ignored."""
    daily_snapshots = last_per_key(
        warehouse.dated(warehouse.loans, "cal_date"),
        ["loan_id", "cal_date"],
        ["snapshot_sk"],
    )
    loan_window = Window.partitionBy("loan_id").orderBy("cal_date")
    is_written_off = col("is_written_off")

    def position_delta(value: Column) -> Column:
        position = when(is_written_off, 0).otherwise(value)
        return position - zeroifnull(lag(position).over(loan_window))

    prior_write_offs = count_if(is_written_off).over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_snapshots = daily_snapshots.withColumn(
        "earlier_losses", prior_write_offs
    ).filter(col("earlier_losses") == 0)
    return valid_snapshots.select(
        first("product_sk").over(loan_window).alias("product_sk"),
        month_number("cal_date").alias("month"),
        when(lag("cal_date").over(loan_window).isNull(), col("principal")).alias(
            "lent"
        ),
        when(is_written_off, col("balance")).alias("written_off"),
        position_delta(col("balance")).alias("balance"),
        position_delta(col("overdue")).alias("overdue"),
        position_delta((col("balance") > 0).cast("int")).alias("loans"),
    )


def portfolio_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly roll-forward per product: opening balance + lending - repayments - write-offs = closing.

    A loan's position carries forward through months without a snapshot. Positions are running sums of per-snapshot
    deltas, which avoids exploding each loan into one row per month.
    """
    warehouse = open_warehouse(spark, source)
    _, last_day = warehouse.calendar_span()
    movements = _build_portfolio_movements(warehouse)
    measures = movements.columns[2:]
    monthly_totals = movements.groupBy("product_sk", "month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    running_window = Window.partitionBy("product_sk").orderBy("month")
    gap_end_month = coalesce(
        lead("month").over(running_window) - 1, month_number(lit(last_day))
    )
    month_ranges = monthly_totals.withColumn("months", sequence("month", gap_end_month))
    gap_filled = month_ranges.select(
        "product_sk", *measures, posexplode("months").alias("wait", "month")
    ).withColumns(
        {name: zeroifnull(when(col("wait") == 0, col(name))) for name in measures}
    )
    amount_columns = {
        "opening_balance": F.sum("balance").over(running_window) - col("balance"),
        "lent": col("lent"),
        "repaid": col("lent") - col("written_off") - col("balance"),
        "written_off": col("written_off"),
        "closing_balance": F.sum("balance").over(running_window),
        "closing_overdue": F.sum("overdue").over(running_window),
    }
    return gap_filled.select(
        "product_sk",
        month_label(month_start("month")).alias("month_label"),
        *(
            amount.cast(_PORTFOLIO_MONEY_TYPE).alias(name)
            for name, amount in amount_columns.items()
        ),
        F.sum("loans").over(running_window).alias("open_loans"),
    )
