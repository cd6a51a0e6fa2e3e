"""A small, synthetic, adversarial extract with every data quality problem that the declared schemas allow.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Keys are skewed: one hot
value of each key accounts for over a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.builders import calendar_rows

_TEXTS = [
    "Ana",
    "ana",
    " Ana ",
    "",
    'Say "hi", twice',
    "two\nlines",
    "Zoé",
    "Zoé",
    "￮",
    "🌿",
    "long" * 30,
]
_AMOUNTS = [
    "0",
    "0.01",
    "0.02",
    "-3.50",
    "10",
    "10",
    "33.34",
    "500",
    "500.01",
    "999999999999.99",
]
_STATUSES = ["success"] * 7 + ["failed", "reversed", "SUCCESS", "success ", "pending"]
_SEGMENTS = ["active", "active", "new", "ACTIVE", " active"]
_BIRTH_DATES = [
    None,
    "",
    "1990-02-28",
    "1990-02-30",
    "0000-01-01",
    "0001-01-01",
    "1990-2-8",
    "1990-02-28\n",
]
_SCORES = [None, -5, 299, 300, 449, 450, 600, 749, 750, 950, 1200]


def generate_adversarial_rows(seed: int = 7) -> dict[str, list[dict]]:
    choice = (rng := random.Random(seed)).choice

    def skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 0.35 else rng.randint(1, max_key)

    def random_date() -> date:
        return date(2023, 10, 1) + timedelta(rng.randrange(470))

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def to_date_sk(day: date) -> int:
        return int(f"{day:%Y%m%d}")

    def add_redeliveries(rows: list[dict], key_col: str) -> list[dict]:
        rows = [{key_col: number} | row for number, row in enumerate(rows, start=1)]
        rows += rng.choices(rows, k=10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_customer(num_customers: int) -> dict:
        return {
            "customer_id": f"C{skewed_key(num_customers)}",
            "first_name": choice(_TEXTS),
            "district": choice([None, *_TEXTS]),
            "segment": choice(_SEGMENTS),
            "credit_score": choice(_SCORES),
            "registered_on": random_date(),
        }

    def make_customer_version(index: int) -> dict:
        start = random_date()
        end = choice(
            [
                None,
                None,
                date.max,
                start,
                start - timedelta(1),
                start + timedelta(rng.randrange(200)),
            ]
        )
        return make_customer(30) | {
            "customer_sk": 2 * index + 1,
            "birth_date": choice(
                [None, date(1, 1, 1), date(1990, 2, 28), date(2025, 6, 1)]
            ),
            "valid_from": start,
            "valid_to": end,
            "is_current": index == 0 or rng.random() < 0.6,
        }

    def make_transaction(index: int) -> dict:
        return {
            "txn_sk": 3 * index + 5,
            "date_sk": to_date_sk(random_date()),
            "customer_sk": 2 * skewed_key(85) - 1,
            "product_sk": choice([2, 2, 3, 3, 4, 9]),
            "merchant_sk": skewed_key(14),
            "channel_sk": choice([1, 1, 1, 2, 2, 9]),
            "txn_id": f"T{skewed_key(500)}",
            "amount": choice(_AMOUNTS),
            "commission": choice(
                ["0", "0.0001", "0.25", "-1.5", "0.27", "999999.9999"]
            ),
            "operating_cost": choice(["0", "0.02", "0.25"]),
            "status": choice(_STATUSES),
            "failure_reason": choice([None, None, *_TEXTS]),
            "txn_time": choice(["00:00:00", "09:30:00", "23:59:59"]),
            "response_ms": maybe_null(rng.randrange(5000)),
        }

    def make_loan_snapshot() -> dict:
        disbursed_on = date(2024, 1, 31) + timedelta(choice([0, 30, 31, 180, 240]))
        return {
            "date_sk": to_date_sk(disbursed_on + timedelta(30 * rng.randint(-1, 5))),
            "customer_sk": 2 * skewed_key(85) - 1,
            "product_sk": choice([1, 1, 1, 4, 2, 9]),
            "channel_sk": choice([1, 1, 2, 9]),
            "state_sk": rng.randint(1, 8),
            "loan_id": f"L{skewed_key(70)}",
            "disbursed_date_sk": choice([to_date_sk(disbursed_on)] * 9 + [19990101]),
            "principal": choice(["0", "100", "1000.01", "999999999999.99"]),
            "balance": choice(_AMOUNTS),
            "overdue": choice(_AMOUNTS),
            "accrued_interest": choice(["0", "5", "99999999.9999"]),
            "installment": maybe_null(choice(["0", "110", "95.55", "2000"])),
            "annual_rate": choice(["0", "0.6", "1.85"]),
            "dpd": choice([-3, 0, 0, 1, 30, 31, 60, 61, 90, 91, 121]),
            "installments_total": maybe_null(choice([0, 1, 12, 12, 360])),
            "installments_paid": maybe_null(choice([0, 1, 12])),
            "is_written_off": rng.random() < 0.15,
        }

    def make_customer_change() -> dict:
        return make_customer(45) | {
            "effective_on": maybe_null(
                choice(
                    [
                        random_date(),
                        date(2024, 12, 31),
                        date(2025, 3, choice([1, 2, 3])),
                    ]
                )
            ),
            "segment": maybe_null(choice(_SEGMENTS)),
            "last_name": maybe_null("Test"),
            "birth_date": choice(_BIRTH_DATES),
            "received_at": datetime.combine(random_date(), time()),
        }

    def make_payment_message() -> dict:
        # The first timestamp falls in a DST gap in the test session's time zone.
        occurred_at = choice(
            [
                datetime(2024, 9, 8, 0, 30),
                *[datetime.combine(random_date(), time(23, 59, 59, 999_999))] * 5,
            ]
        )
        return {
            "txn_id": f"T{skewed_key(900)}",
            "occurred_at": maybe_null(occurred_at),
            "customer_id": maybe_null(f"C{skewed_key(33)}"),
            "product_id": maybe_null(choice(["PAY", "PAY", "PAY", "SEND", "pay"])),
            "merchant_id": maybe_null(f"M{skewed_key(10)}"),
            "channel_id": maybe_null(choice(["APP", "DESK", "app "])),
            "amount": maybe_null(choice(_AMOUNTS)),
            "status": maybe_null(choice(_STATUSES)),
            "failure_reason": choice([None, *_TEXTS]),
            "response_ms": choice([None, -32769, -32768, 5, 32767, 32768]),
            "received_at": datetime.combine(random_date(), time()),
        }

    def make_contract() -> dict:
        return {
            "customer_id": maybe_null(f"C{skewed_key(33)}"),
            "product_id": maybe_null(choice(["LOAN"] * 5 + ["loan"])),
            "channel_id": maybe_null(choice(["APP", "DESK", "?"])),
            "disbursed_on": maybe_null(random_date()),
            "principal": maybe_null(
                choice(
                    ["-1", "0", "0.01", "4.10", "100.01", "1230", "1000", "54321.09"]
                )
            ),
            "annual_rate": maybe_null(
                choice(["-0.01", "0", "0", "0.6", "0.6", "0.85", "1.85", "1.418"])
            ),
            "term_days": maybe_null(choice([0, 7, 30, 59, 60, 60, 100, 360, 1080])),
            "credit_score": choice(_SCORES),
        }

    def make_arrears_movement() -> dict:
        return {
            "contract_no": skewed_key(90),
            "step_no": rng.randint(-1, 8),
            "dpd_delta": choice([None, -60, -15, 0, 15, 15, 30, 30, 45, 120, 121]),
            "received_at": datetime.combine(random_date(), time()),
        }

    def make_merchant(index: int) -> dict:
        sector = (
            "N/A"
            if index in (0, 5)
            else choice(["food", "Food", "tools", "books", "fuel", "toys"])
        )
        return {
            "merchant_id": f"M{skewed_key(8)}",
            "sector": sector,
            "mdr": choice([None, "0.0025", "0.0125", "0.028"]),
        }

    consecutive_month_txns = [
        make_transaction(2000 + index)
        | {"customer_sk": 3, "date_sk": 20240105 + 100 * (index % 4)}
        for index in range(8)
    ]
    products = [
        ("LOAN", "Loan", "loan"),
        ("PAY", "Pay", "payment"),
        ("SEND", "Send", "transfer"),
        ("TWIN", "Loan", "loan"),
    ]
    return {
        "dim_calendar": calendar_rows(date(2023, 10, 15)),
        "dim_product": [
            {
                "product_id": code,
                "product_name": name,
                "product_type": product_type,
                "min_amount": 1,
                "max_amount": 500,
            }
            for code, name, product_type in products
        ],
        "dim_customer": [make_customer_version(index) for index in range(80)],
        "dim_merchant": [make_merchant(index) for index in range(12)],
        "fact_transactions": [make_transaction(index) for index in range(1200)]
        + consecutive_month_txns,
        "fact_loans": [make_loan_snapshot() for _ in range(500)],
        "customer_feed": add_redeliveries(
            [make_customer_change() for _ in range(300)], "change_id"
        ),
        "payment_feed": add_redeliveries(
            [make_payment_message() for _ in range(500)], "message_id"
        ),
        "loan_contracts": add_redeliveries(
            [make_contract() for _ in range(80)] + [{"contract_no": 10**11}],
            "contract_no",
        ),
        "arrears_feed": add_redeliveries(
            [make_arrears_movement() for _ in range(500)], "movement_id"
        ),
    }
