"""Loan calculations: terms, 30-day snapshots, arrears and implied rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from lendlake.functions import credit
from lendlake.operators.picking import last_per_key

# A loan in arrears is tracked for this many steps after its last installment was due.
STEPS_AFTER_TERM = 2

_NEWTON_STEPS = 6


def invalid_term_conditions() -> dict[str, Column]:
    """Return the conditions that make a contract's terms invalid for a repayment schedule, keyed by reason."""
    return {
        "missing_disbursement_day": col("disbursed_on").isNull(),
        "bad_term": col("term_days").isNull() | (col("term_days") <= 0),
        "bad_principal": col("principal").isNull() | (col("principal") <= 0),
        "bad_rate": col("annual_rate").isNull() | (col("annual_rate") < 0),
    }


def with_terms(contracts_df: DataFrame) -> DataFrame:
    """Add ``installments_total``, ``maturity_date`` and ``installment``, which are null for invalid terms."""
    is_valid = ~greatest(*invalid_term_conditions().values())
    return contracts_df.withColumns(
        {
            "installments_total": when(
                is_valid, credit.installments_total("term_days")
            ),
            "maturity_date": when(is_valid, date_add("disbursed_on", "term_days")),
        }
    ).withColumn(
        "installment",
        when(
            is_valid,
            credit.installment("principal", "annual_rate", "installments_total"),
        ),
    )


def get_latest_movements(movements_df: DataFrame) -> DataFrame:
    """Return the latest arrears movement per contract and step, dropping duplicates and superseded records."""
    projected_df = movements_df.select(
        "contract_no", "step_no", "movement_id", "dpd_delta"
    )
    return last_per_key(projected_df, ["contract_no", "step_no"], ["movement_id"])


def expand_steps(contracts_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Explode each contract into 30-day steps from disbursement to shortly after its term, up to ``cutoff_date``."""
    steps_to_cutoff = floor(
        datediff(lit(cutoff_date), "disbursed_on") / credit.PERIOD_DAYS
    ).cast("int")
    last_step = least(col("installments_total") + STEPS_AFTER_TERM, steps_to_cutoff)
    return (
        contracts_df.filter(col("disbursed_on") <= cutoff_date)
        .withColumn("step_no", explode(sequence(lit(0), last_step)))
        .withColumn(
            "snapshot_on", date_add("disbursed_on", col("step_no") * credit.PERIOD_DAYS)
        )
    )


def accumulate_dpd(steps_df: DataFrame, ends_loan: Column) -> DataFrame:
    """Accumulate ``dpd_delta`` into ``dpd`` per contract, dropping the steps after the first to match ``ends_loan``.

    Days past due (DPD) is floored at zero, which makes it a recurrence. It equals the running sum of the deltas minus
    the running minimum of that sum (if negative), so two window functions replace a loop.
    """
    window = Window.partitionBy("contract_no").orderBy("step_no")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        steps_df.withColumn(
            "_drift", F.sum(zeroifnull("dpd_delta")).over(cumulative_window)
        )
        .withColumn(
            "dpd",
            col("_drift") - least(F.min("_drift").over(cumulative_window), lit(0)),
        )
        .withColumn("_ends_before", count_if(ends_loan).over(preceding_window))
        .filter(col("_ends_before") == 0)
        .withColumn("dpd", col("dpd").cast("int"))
        .drop("_drift", "_ends_before")
    )


def with_balances(snapshots_df: DataFrame) -> DataFrame:
    """Add balance, arrears and interest columns. Payments are equal at every step, so no running total is needed."""
    step = col("step_no")

    def balance_after(num_payments: Column) -> Column:
        return greatest(col("principal") - col("_payment") * num_payments, lit(0)).cast(
            "decimal(18,2)"
        )

    return (
        snapshots_df.withColumn(
            "_payment",
            credit.expected_payment("installment", "credit_score").cast(
                "decimal(24,2)"
            ),
        )
        .withColumns(
            {
                "balance": balance_after(step + 1),
                "overdue": credit.overdue_amount(balance_after(step), "dpd").cast(
                    "decimal(24,2)"
                ),
                "accrued_interest": credit.accrued_interest(
                    "principal", "annual_rate", step
                ).cast("decimal(24,4)"),
                "installments_paid": least(step, col("installments_total")),
                "installments_overdue": credit.installments_overdue("dpd"),
            }
        )
        .drop("_payment")
    )


def build_snapshots(
    contracts_df: DataFrame, movements_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Build each loan's 30-day snapshots until payoff or write-off. Expects deduplicated contracts with valid terms."""
    is_paid = (col("step_no") >= col("installments_total")) & (col("dpd") == 0)
    steps_df = expand_steps(contracts_df, cutoff_date).join(
        get_latest_movements(movements_df), ["contract_no", "step_no"], "left"
    )
    snapshots_df = accumulate_dpd(
        steps_df, ends_loan=is_paid | (col("dpd") > credit.WRITE_OFF_DPD)
    )
    return with_balances(snapshots_df).withColumn(
        "state_id", credit.loan_state("dpd", is_paid)
    )


def with_implied_rate(loans_df: DataFrame) -> DataFrame:
    """Add each loan's internal rate of return as ``monthly_rate`` and ``effective_annual_rate``.

    The installments must sum to more than the principal. With x = ln(1 + rate), the log of their present value is
    convex and nearly linear in x, so Newton's method reaches full precision in a few iterations. The initial guess is
    the perpetuity rate, which is an overestimate, and each iterate is clamped to the lower bound given by Jensen's
    inequality.
    """
    num_periods = col("installments_total").cast("double")
    log_rate = col("_force")
    annuity_factor = col("principal").cast("double") / col("installment").cast("double")
    lower_bound = 2 * log(num_periods / col("_factor")) / (num_periods + 1)
    residual = log(-expm1(-num_periods * log_rate) / expm1(log_rate) / col("_factor"))
    duration = 1 + 1 / expm1(log_rate) - num_periods / expm1(num_periods * log_rate)
    next_log_rate = greatest(log_rate + residual / duration, lower_bound)

    result_df = loans_df.withColumns(
        {"_factor": annuity_factor, "_force": log1p(1 / annuity_factor)}
    )
    for _ in range(_NEWTON_STEPS):
        result_df = result_df.withColumn("_force", next_log_rate)
    rate_columns = {
        "monthly_rate": expm1(log_rate),
        "effective_annual_rate": expm1(12 * log_rate),
    }
    return result_df.withColumns(rate_columns).drop("_factor", "_force")
