"""Credit scores, repayment terms and arrears."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    coalesce,
    floor,
    greatest,
    lit,
    split,
    transform,
    when,
)

from lendlake.functions import ColumnOrName, column, first_match

# The valid credit score range, the default for a missing score, and the minimum score for each risk level.
MIN_SCORE, MAX_SCORE = 300, 950
DEFAULT_CREDIT_SCORE = 600
RISK_LEVEL_MIN_SCORES = {"low": 750, "medium": 600, "high": 450, "very_high": MIN_SCORE}

# Loans advance in 30-day periods. Each open state has a maximum DPD (days past due); beyond the highest one the
# loan is written off.
PERIOD_DAYS = 30
WRITE_OFF_DPD = 120
STATE_MAX_DPD = {
    "current": 0,
    "early_arrears": 30,
    "mid_arrears": 60,
    "severe_arrears": WRITE_OFF_DPD,
}
PAID = "paid"
WRITTEN_OFF = "written_off"

# A borrower's arrears probability is max(BASE_ARREARS_PROBABILITY - score / SCORE_SCALE, MIN_ARREARS_PROBABILITY).
BASE_ARREARS_PROBABILITY = Decimal("0.40")
SCORE_SCALE = 1400
MIN_ARREARS_PROBABILITY = Decimal("0.02")

# OVERDUE_SHARE of the balance becomes overdue for every OVERDUE_DAYS days past due.
OVERDUE_SHARE = Decimal("0.1")
OVERDUE_DAYS = 90

_CENTS_TYPE = "decimal(18,2)"
_CENT = Decimal("0.01")
_FRACTION_TYPE = "decimal(38,37)"


def clamp_score(score: ColumnOrName) -> Column:
    """Clamp the score to the valid range, preserving nulls."""
    score = column(score)
    return (
        when(score < MIN_SCORE, MIN_SCORE)
        .when(score > MAX_SCORE, MAX_SCORE)
        .otherwise(score)
    )


def risk_level(score: ColumnOrName) -> Column:
    return first_match(
        {
            level: clamp_score(score) >= min_score
            for level, min_score in RISK_LEVEL_MIN_SCORES.items()
        }
    )


def risk_level_with_default(score: ColumnOrName) -> Column:
    """Return the risk level for a new customer version, using the default score if the score is null."""
    return risk_level(coalesce(column(score), lit(DEFAULT_CREDIT_SCORE)))


def loan_state(
    dpd: ColumnOrName, is_paid: Column, is_written_off: Column | bool = False
) -> Column:
    """Derive a snapshot's ``state_id``. The catalog's DPD ranges overlap, so a lookup there would be ambiguous."""
    open_states = {
        state: column(dpd) <= max_dpd for state, max_dpd in STATE_MAX_DPD.items()
    }
    return first_match(
        {
            PAID: is_paid,
            WRITTEN_OFF: (column(dpd) > WRITE_OFF_DPD) | is_written_off,
            **open_states,
        }
    )


def installments_total(term_days: ColumnOrName) -> Column:
    return greatest(floor(column(term_days) / PERIOD_DAYS), lit(1)).cast("int")


def _decimal_power(base: Column, exponent: Column) -> Column:
    """Raise a decimal in [0, 1] to a positive integer power by repeated squaring. Each step keeps 35 decimal places."""

    def square_and_multiply(acc: Column, bit: Column) -> Column:
        squared = (acc * acc).cast(_FRACTION_TYPE)
        return when(
            bit == "1", (squared * base.cast(_FRACTION_TYPE)).cast(_FRACTION_TYPE)
        ).otherwise(squared)

    return aggregate(
        split(F.bin(exponent), ""), lit(1).cast(_FRACTION_TYPE), square_and_multiply
    )


def installment(
    principal: ColumnOrName, annual_rate: ColumnOrName, num_installments: ColumnOrName
) -> Column:
    """Return the fixed monthly payment that amortizes the principal at ``annual_rate / 12``, rounded half up to cents.

    All arithmetic is decimal. Division keeps only six decimal places, which can round a value just below half a cent
    up to the tie, so the rounded result is verified by multiplying back.
    """
    principal = column(principal)
    annual_rate = column(annual_rate)
    num_installments = column(num_installments)
    annual_interest = principal * annual_rate

    def divide_and_round(divisor: Column) -> Column:
        rounded = (annual_interest / divisor).cast(_CENTS_TYPE)
        is_too_high = F.round((rounded - _CENT / 2) * divisor, 14) > annual_interest
        return when(is_too_high, rounded - _CENT).otherwise(rounded).cast(_CENTS_TYPE)

    discount_factor = _decimal_power(
        lit(12).cast("decimal(38,36)") / (annual_rate + 12), num_installments
    )
    divisor = ((1 - discount_factor) * 12).cast("decimal(32,30)")
    annuity = transform(array(divisor), divide_and_round)[0]
    return when(
        annual_rate == 0, (principal / num_installments).cast(_CENTS_TYPE)
    ).otherwise(annuity)


def expected_payment(amount_due: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the expected payment per installment, ``amount_due * (1 - arrears probability / 2)``, rounded to cents."""
    score = coalesce(column(score), lit(DEFAULT_CREDIT_SCORE))
    # Keep the probability multiplied by SCORE_SCALE so that the only division comes last and rounding is exact.
    scaled_probability = greatest(
        lit(MIN_ARREARS_PROBABILITY * SCORE_SCALE),
        lit(BASE_ARREARS_PROBABILITY * SCORE_SCALE) - score,
    )
    return F.round(
        column(amount_due) * (2 * SCORE_SCALE - scaled_probability) / (2 * SCORE_SCALE),
        2,
    )


def overdue_amount(opening_balance: ColumnOrName, dpd: ColumnOrName) -> Column:
    return F.round(
        column(opening_balance) * column(dpd) * OVERDUE_SHARE / OVERDUE_DAYS, 2
    )


def accrued_interest(
    principal: ColumnOrName, annual_rate: ColumnOrName, periods: ColumnOrName
) -> Column:
    """Return simple interest on the principal since disbursement, rounded to four decimal places."""
    return F.round(column(principal) * column(annual_rate) * column(periods) / 12, 4)


def installments_overdue(dpd: ColumnOrName) -> Column:
    """Convert DPD to a number of installments, rounding half to even."""
    return bround(column(dpd) / PERIOD_DAYS).cast("int")
