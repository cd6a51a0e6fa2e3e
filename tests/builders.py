"""Test data builders. Rows specify only the columns relevant to a test. All people and companies are fictional."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendlake import tables
from lendlake.tables import Field, Table

_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 0),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), False),
    "date": (pa.date32(), "2024-01-01"),
    "timestamp_ntz": (pa.timestamp("us"), "2024-01-01 12:00:00"),
}

_DEFAULT_CUSTOMER = {
    "customer_id": "C1",
    "first_name": "Ana",
    "last_name": "Test",
    "document_type": "resident",
    "document_number": "0",
    "segment": "active",
    "credit_score": 700,
    "registered_on": "2024-01-01",
}
_COLUMN_DEFAULTS = {
    "dim_customer": _DEFAULT_CUSTOMER | {"risk_level": "medium", "is_current": True},
    "fact_transactions": {
        "date_sk": 20240110,
        "product_sk": 2,
        "amount": 100,
        "status": "success",
    },
    "fact_loans": {
        "date_sk": 20240110,
        "loan_id": "L1",
        "disbursed_date_sk": 20240110,
        "principal": 1000,
        "balance": 1000,
        "installments_total": 12,
        "installments_paid": 0,
    },
    "customer_feed": _DEFAULT_CUSTOMER | {"effective_on": "2024-01-01"},
    "payment_feed": {
        "occurred_at": "2024-01-10 12:00:00",
        "customer_id": "C1",
        "product_id": "PAY",
        "merchant_id": "SHOP",
        "channel_id": "APP",
        "amount": 100,
        "status": "success",
    },
    "loan_contracts": {
        "customer_id": "C1",
        "product_id": "LOAN",
        "channel_id": "APP",
        "disbursed_on": "2024-01-01",
        "principal": 1000,
        "annual_rate": "0.85",
        "term_days": 90,
    },
}


def calendar_rows(
    start_date: date = date(2023, 1, 1), end_date: date = date(2024, 12, 31)
) -> list[dict]:
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return [
        {
            "date_sk": int(f"{day:%Y%m%d}"),
            "cal_date": day,
            "cal_year": day.year,
            "cal_quarter": (day.month + 2) // 3,
            "cal_month": day.month,
            "weekday_no": day.isoweekday(),
            "day_name": f"{day:%A}",
            "is_payday": day.day == 15 or (day + timedelta(1)).day == 1,
        }
        for day in days
    ]


_LOAN_STATE_IDS = (
    "current",
    "early_arrears",
    "mid_arrears",
    "severe_arrears",
    "written_off",
    "paid",
    "refinanced",
)
_DEFAULT_ROWS = {
    "dim_calendar": calendar_rows(),
    "dim_customer": [{}],
    "dim_product": [
        {"product_id": "LOAN", "product_name": "Loan", "product_type": "loan"},
        {
            "product_id": "PAY",
            "product_name": "Pay",
            "product_type": "payment",
            "min_amount": 1,
            "max_amount": 500,
        },
        {"product_id": "SEND", "product_name": "Send", "product_type": "transfer"},
    ],
    "dim_merchant": [
        {"merchant_id": "NONE", "sector": "N/A", "mdr": 0},
        {"merchant_id": "SHOP", "sector": "food", "mdr": "0.025"},
    ],
    "dim_channel": [
        {"channel_id": "APP", "channel_name": "App", "unit_cost": "0.02"},
        {"channel_id": "DESK", "channel_name": "Desk"},
    ],
    "dim_loan_state": [
        {
            "state_id": state,
            "provision_rate": Decimal(index) / 10,
            "is_final": state in ("written_off", "paid"),
        }
        for index, state in enumerate(_LOAN_STATE_IDS)
    ],
}


def _get_type_and_default(field: Field) -> tuple[pa.DataType, object]:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", field.type):
        return pa.decimal128(int(decimal_match[1]), int(decimal_match[2])), 0
    return _ARROW_TYPES_AND_DEFAULTS[field.type]


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return (
            date.fromisoformat(value)
            if pa.types.is_date(arrow_type)
            else datetime.fromisoformat(value)
        )
    return value


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, defaulting omitted columns. Keys and transaction ids increment from 1 unless given."""
    assert {name for row in rows for name in row} <= {
        field.name for field in table.fields
    }
    defaults = _COLUMN_DEFAULTS.get(table.name, {})
    rows = [
        {table.key: number, "txn_id": f"T{number}"} | defaults | row
        for number, row in enumerate(rows, start=1)
    ]
    columns = {}
    for field in table.delivered:
        arrow_type, type_default = _get_type_and_default(field)
        values = (
            row.get(field.name, None if field.nullable else type_default)
            for row in rows
        )
        columns[field.name] = pa.array(
            [_coerce_value(value, arrow_type) for value in values], arrow_type
        )
    return pa.table(columns)


def frame(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def write_extract(directory: Path, **rows: list[dict]) -> str:
    """Write every table and feed as Parquet. Omitted dimensions get default rows; other omitted tables are empty."""
    for table in (*tables.WAREHOUSE_TABLES, *tables.FEEDS):
        table_rows = rows.pop(table.name, _DEFAULT_ROWS.get(table.name, []))
        pq.write_table(
            build_arrow_table(table, table_rows), directory / f"{table.name}.parquet"
        )
    assert not rows
    return str(directory)


def rows_from_columns(**columns: list) -> list[dict]:
    """Transpose equal-length columns into row dicts."""
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows, nulls first, with dates as strings and decimals as floats. One column yields scalars."""
    rows = [
        tuple(map(_normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
