import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from lendlake.functions import arithmetic, credit, dates, payments, text
from lendlake.runtime import create_small_df


@pytest.fixture
def evaluate(spark):
    """Return a function that casts rows of strings or numbers to the given types and evaluates an expression on them."""

    def evaluate_expression(expression, rows, **column_types):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        string_rows = [
            tuple(None if value is None else str(value) for value in row)
            for row in rows
        ]
        raw_df = create_small_df(
            spark, string_rows, ", ".join(f"{name} string" for name in column_types)
        )
        typed_df = raw_df.select(
            *(col(name).cast(dtype) for name, dtype in column_types.items())
        )
        return [row[0] for row in typed_df.select(expression).collect()]

    return evaluate_expression


def round_cents(value: Fraction) -> Decimal:
    return Decimal((200 * value + 1) // 2) / 100


def test_truncated_mean_rounds_toward_zero(evaluate):
    rows = [(3, 2), (-3, 2), (5, 0), (None, 1)]
    assert evaluate(
        arithmetic.truncated_mean("a", "n"), rows, a="bigint", n="bigint"
    ) == [1, -1, None, None]


def test_ratio_with_zero_denominator_is_null(evaluate):
    assert evaluate(
        arithmetic.ratio("a", "b"), [(1, 4), (1, 0), (1, None)], a="int", b="int"
    ) == [0.25, None, None]


def test_rounded_percent_change_is_exact_near_rounding_ties(evaluate):
    cases = {
        (400, 300): 33,
        (201, 200): 1,
        (199, 200): -1,
        ("100499999999.9999", 10**11): 0,
        (-201, -200): 1,
        (100, -200): -150,
        (5, 0): None,
        (5, None): None,
    }
    change = arithmetic.rounded_percent_change("now", "before")
    assert evaluate(change, cases, now="decimal(24,4)", before="decimal(24,4)") == list(
        cases.values()
    )


def test_spanish_number_formatting(evaluate):
    decimal_cases = {
        "1234.125": "1.234,13",
        "0.5": "0,50",
        "-0.004": "0,00",
        "999.995": "1.000,00",
        None: None,
    }
    assert evaluate(
        text.format_spanish_number("x"), decimal_cases, x="decimal(20,3)"
    ) == list(decimal_cases.values())
    integer_cases = {"-1234567.5": "-1.234.568", "2.5": "3", "-0.4": "0"}
    assert evaluate(
        text.format_spanish_number("x", 0), integer_cases, x="decimal(20,3)"
    ) == list(integer_cases.values())


def test_business_ids_are_padded_but_never_truncated(evaluate):
    assert evaluate(
        text.format_business_id("COM", "n", 4), [0, 7, 12345], n="bigint"
    ) == ["COM0000", "COM0007", "COM12345"]


def test_full_name_treats_null_part_as_empty(evaluate):
    rows = [("Ana", "Test"), (None, "Test")]
    assert evaluate(
        text.full_name(), rows, first_name="string", last_name="string"
    ) == ["Ana Test", " Test"]


def test_month_difference_counts_calendar_month_boundaries(evaluate):
    month_diff = dates.month_number("b") - dates.month_number("a")
    rows = [
        ("2024-01-31", "2024-02-01"),
        ("2024-01-01", "2024-01-31"),
        ("2024-01-01", "2023-12-31"),
    ]
    assert evaluate(month_diff, rows, a="date", b="date") == [1, 0, -1]


def test_age_uses_365_day_years(evaluate):
    age = dates.age_in_years("born", date(2024, 12, 31))
    assert evaluate(
        age, ["2024-01-01", "2024-01-02", "2025-01-01", None], born="date"
    ) == [1, 0, -1, None]


def test_parse_date_strict_accepts_only_valid_iso_dates(evaluate):
    assert evaluate(
        dates.parse_date_strict("t"), ["2024-02-29", "0001-01-01"], t="string"
    ) == [date(2024, 2, 29), date.min]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "",
        None,
    ]
    assert evaluate(dates.parse_date_strict("t"), invalid, t="string") == [None] * len(
        invalid
    )


def test_time_functions_ignore_daylight_saving(evaluate):
    dst_gap_rows = ["2024-09-08 00:30:59.999"]
    assert evaluate(dates.format_time("t"), dst_gap_rows, t="timestamp_ntz") == [
        "00:30:59"
    ]
    assert evaluate(
        dates.truncate_to_hour("t").cast("string"), dst_gap_rows, t="timestamp_ntz"
    ) == ["2024-09-08 00:00:00"]


def test_only_successful_payments_earn_commission(evaluate):
    cases = {
        ("success", "0.02", "0.0025"): Decimal("0.0001"),
        ("success", "-0.02", "0.0025"): Decimal("-0.0001"),
        ("success", 100, None): 0,
        ("SUCCESS", 100, "0.02"): 0,
        ("failed", 100, "0.02"): 0,
    }
    commission = payments.commission("status", "amount", "mdr")
    assert evaluate(
        commission, cases, status="string", amount="decimal(14,2)", mdr="decimal(5,4)"
    ) == list(cases.values())


def test_risk_level_boundaries(evaluate):
    cases = {
        -1: "very_high",
        449: "very_high",
        450: "high",
        599: "high",
        600: "medium",
        749: "medium",
        750: "low",
    }
    cases[None] = None
    assert evaluate(credit.risk_level("score"), cases, score="int") == list(
        cases.values()
    )


def test_loan_state_boundaries(evaluate):
    cases = {
        (0, False): "current",
        (1, False): "early_arrears",
        (30, False): "early_arrears",
        (31, False): "mid_arrears",
        (60, False): "mid_arrears",
        (61, False): "severe_arrears",
        (120, False): "severe_arrears",
        (121, False): "written_off",
        (0, True): "paid",
    }
    assert evaluate(
        credit.loan_state("dpd", col("paid")), cases, dpd="int", paid="boolean"
    ) == list(cases.values())


def test_installments_overdue_rounds_half_to_even(evaluate):
    assert evaluate(
        credit.installments_overdue("dpd"), [15, 16, 45, 75], dpd="int"
    ) == [0, 1, 2, 2]


def test_installment_matches_exact_arithmetic_on_half_cent_ties(evaluate):
    principals = [
        Decimal(cents) / 100
        for cents in (*range(1, 1300), *range(12_610, 400_000, 12_610), 3_857_805)
    ]
    rows = list(
        product(
            principals,
            map(Decimal, ["0", "0.6", "0.85", "1.2", "1.4178"]),
            [1, 2, 3, 6, 12],
        )
    )

    def exact_installment(principal, annual_rate, periods):
        rate = Fraction(annual_rate) / 12
        return Fraction(principal) * (
            rate / (1 - (1 + rate) ** -periods) if rate else Fraction(1, periods)
        )

    assert {
        periods
        for *terms, periods in rows
        if terms[1] and (exact_installment(*terms, periods) * 200) % 2 == 1
    } == {1, 2, 3, 6}
    actual = evaluate(
        credit.installment("p", "r", "n"),
        rows,
        p="decimal(14,2)",
        r="decimal(6,4)",
        n="int",
    )
    assert actual == [round_cents(exact_installment(*row)) for row in rows]


def test_installment_matches_exact_arithmetic_up_to_max_principal(evaluate):
    rng = random.Random(0)
    principals = [
        Decimal(cents) / 100
        for cents in (10**14 - 1, *(rng.randrange(10**14) for _ in range(500)))
    ]
    rates = [
        Decimal(rate) / 10_000
        for rate in (1, 999_999, *(rng.randrange(1, 30_000) for _ in range(30)))
    ]
    rows = [
        (principal, rate, rng.choice([1, 2, 7, 12, 60, 360]))
        for principal in principals
        for rate in rates
    ]
    actual = evaluate(
        credit.installment("p", "r", "n"),
        rows,
        p="decimal(14,2)",
        r="decimal(6,4)",
        n="int",
    )
    assert actual == [
        round_cents(Fraction(p) * Fraction(r) / 12 / (1 - (1 + Fraction(r) / 12) ** -n))
        for p, r, n in rows
    ]


def test_expected_payment_matches_exact_arithmetic(evaluate):
    rows = list(
        product(
            [Decimal(due) / 100 for due in range(9_950, 10_051)],
            [None, -(2**31), 0, 300, 420, 532, 950],
        )
    )

    def exact_payment(due, score):
        probability = max(
            Fraction(2, 100),
            Fraction(40, 100) - Fraction(600 if score is None else score, 1400),
        )
        payment = Fraction(due) * (1 - probability / 2)
        return (Decimal(payment.numerator) / payment.denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    actual = evaluate(
        credit.expected_payment("due", "score"), rows, due="decimal(18,2)", score="int"
    )
    assert actual == [exact_payment(*row) for row in rows]
