"""The data model: six dimension tables, two fact tables and their four source feeds.

Parquet does not enforce keys, nullability, lengths or defaults. They are declared here once, and the readers, loads
and constraint validation all use these declarations.
"""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` and ``formula`` are SQL; a column with a formula is derived, not ingested."""

    name: str
    type: str
    nullable: bool = False
    length: int | None = None
    default: str | None = None
    formula: str | None = None
    parent: "Table | None" = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the key."""

    namespace: str
    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def path(self) -> str:
        """The table's relative path in the warehouse."""
        return f"{self.namespace}/{self.name}"

    @property
    def is_fact(self) -> bool:
        return self.namespace == "fact"

    @property
    def delivered(self) -> tuple[Field, ...]:
        """The columns that a source must supply, which excludes derived columns."""
        return tuple(field for field in self.fields if not field.formula)

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)

    @property
    def schema(self) -> str:
        """The source columns as a Spark DDL schema string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.delivered)

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def widened(self, **column_types: str) -> "Table":
        """Return a copy of the table with the named columns widened to the given types."""
        fields = tuple(
            replace(field, type=column_types.get(field.name, field.type))
            for field in self.fields
        )
        return replace(self, fields=fields)


def _define_table(namespace: str, name: str, *fields: Field) -> Table:
    return Table(namespace, name, fields)


CALENDAR = _define_table(
    "dim",
    "dim_calendar",
    Field("date_sk", "bigint"),
    Field("cal_date", "date"),
    Field("cal_year", "int"),
    Field("cal_quarter", "int"),
    Field("cal_month", "int"),
    Field("month_name", "string", length=20),
    Field("iso_week", "int"),
    Field("day_of_month", "int"),
    Field("weekday_no", "int"),
    Field("day_name", "string", length=20),
    Field("is_weekend", "boolean", default="false"),
    Field("is_holiday", "boolean", default="false"),
    Field("holiday_name", "string", nullable=True, length=60),
    Field("is_payday", "boolean", default="false"),
    Field("is_month_end", "boolean", default="false"),
)

CUSTOMERS = _define_table(
    "dim",
    "dim_customer",
    Field("customer_sk", "bigint"),
    Field("customer_id", "string", length=20),
    Field("first_name", "string", length=100),
    Field("last_name", "string", length=100),
    Field("document_type", "string", length=10),
    Field("document_number", "string", length=15),
    Field("birth_date", "date", nullable=True),
    Field("gender", "string", nullable=True, length=1),
    Field("district", "string", nullable=True, length=80),
    Field("department", "string", nullable=True, length=80),
    Field("education", "string", nullable=True, length=40),
    Field("segment", "string", length=30),
    Field("risk_level", "string", length=20),
    Field("credit_score", "int", nullable=True),
    Field("acquisition_channel", "string", nullable=True, length=40),
    Field("registered_on", "date"),
    Field("valid_from", "date"),
    Field("valid_to", "date", nullable=True),
    Field("is_current", "boolean", default="true"),
)

PRODUCTS = _define_table(
    "dim",
    "dim_product",
    Field("product_sk", "bigint"),
    Field("product_id", "string", length=20),
    Field("product_name", "string", length=100),
    Field("product_type", "string", length=40),
    Field("category", "string", nullable=True, length=60),
    Field("currency", "string", length=3, default="'PEN'"),
    Field("term_days", "int", nullable=True),
    Field("reference_rate", "decimal(6,4)", nullable=True),
    Field("min_amount", "decimal(12,2)", nullable=True),
    Field("max_amount", "decimal(12,2)", nullable=True),
    Field("is_active", "boolean", default="true"),
    Field("launched_on", "date", nullable=True),
)

MERCHANTS = _define_table(
    "dim",
    "dim_merchant",
    Field("merchant_sk", "bigint"),
    Field("merchant_id", "string", length=20),
    Field("merchant_name", "string", length=150),
    Field("tax_id", "string", nullable=True, length=11),
    Field("sector", "string", length=80),
    Field("sector_group", "string", nullable=True, length=60),
    Field("merchant_size", "string", length=20),
    Field("district", "string", nullable=True, length=80),
    Field("department", "string", nullable=True, length=80),
    Field("mdr", "decimal(5,4)", nullable=True),
    Field("is_active", "boolean", default="true"),
    Field("joined_on", "date", nullable=True),
)

CHANNELS = _define_table(
    "dim",
    "dim_channel",
    Field("channel_sk", "bigint"),
    Field("channel_id", "string", length=20),
    Field("channel_name", "string", length=60),
    Field("channel_type", "string", length=40),
    Field("platform", "string", nullable=True, length=40),
    Field("unit_cost", "decimal(8,4)", nullable=True),
)

LOAN_STATES = _define_table(
    "dim",
    "dim_loan_state",
    Field("state_sk", "bigint"),
    Field("state_id", "string", length=20),
    Field("state_name", "string", length=60),
    Field("regulatory_category", "string", nullable=True, length=20),
    Field("dpd_min", "int", nullable=True),
    Field("dpd_max", "int", nullable=True),
    Field("needs_provision", "boolean", default="false"),
    Field("provision_rate", "decimal(5,4)", nullable=True),
    Field("is_final", "boolean", default="false"),
)

TRANSACTIONS = _define_table(
    "fact",
    "fact_transactions",
    Field("txn_sk", "bigint"),
    Field("date_sk", "bigint", parent=CALENDAR),
    Field("customer_sk", "bigint", parent=CUSTOMERS),
    Field("product_sk", "bigint", parent=PRODUCTS),
    Field("merchant_sk", "bigint", parent=MERCHANTS),
    Field("channel_sk", "bigint", parent=CHANNELS),
    Field("txn_id", "string", length=40),
    Field("amount", "decimal(14,2)"),
    Field("commission", "decimal(10,4)", default="0"),
    Field("operating_cost", "decimal(10,4)", default="0"),
    Field("status", "string", length=30),
    Field("failure_reason", "string", nullable=True, length=100),
    Field("txn_time", "string", length=8),
    Field("response_ms", "int", nullable=True),
    Field("margin", "decimal(11,4)", formula="commission - operating_cost"),
)

LOANS = _define_table(
    "fact",
    "fact_loans",
    Field("snapshot_sk", "bigint"),
    Field("date_sk", "bigint", parent=CALENDAR),
    Field("customer_sk", "bigint", parent=CUSTOMERS),
    Field("product_sk", "bigint", parent=PRODUCTS),
    Field("channel_sk", "bigint", parent=CHANNELS),
    Field("state_sk", "bigint", parent=LOAN_STATES),
    Field("loan_id", "string", length=40),
    Field("disbursed_date_sk", "bigint", parent=CALENDAR),
    Field("principal", "decimal(14,2)"),
    Field("balance", "decimal(14,2)"),
    Field("overdue", "decimal(14,2)", default="0"),
    Field("accrued_interest", "decimal(12,4)", default="0"),
    Field("installment", "decimal(10,2)", nullable=True),
    Field("annual_rate", "decimal(6,4)"),
    Field("term_days", "int"),
    Field("maturity_date", "date"),
    Field("dpd", "int", default="0"),
    Field("installments_total", "int", nullable=True),
    Field("installments_paid", "int", nullable=True),
    Field("installments_overdue", "int", default="0"),
    Field("is_refinanced", "boolean", default="false"),
    Field("is_written_off", "boolean", default="false"),
)

STATIC_DIMENSIONS = (CHANNELS, LOAN_STATES)
DIMENSIONS = (CALENDAR, CUSTOMERS, PRODUCTS, MERCHANTS, *STATIC_DIMENSIONS)
FACTS = (TRANSACTIONS, LOANS)
WAREHOUSE_TABLES = (*DIMENSIONS, *FACTS)

# Secondary indexes for a relational database, by table. All are non-unique.
INDEXES = {
    CUSTOMERS.name: (("customer_id",), ("customer_id", "is_current")),
    TRANSACTIONS.name: (("date_sk",), ("customer_sk",), ("product_sk",), ("txn_id",)),
    LOANS.name: (
        ("date_sk",),
        ("customer_sk",),
        ("disbursed_date_sk",),
        ("loan_id",),
        ("dpd",),
    ),
}

# In every feed the key increases in send order, and a redelivered row is an exact duplicate.

CUSTOMER_FEED = _define_table(
    "feed",
    "customer_feed",
    Field("change_id", "bigint"),
    Field("customer_id", "string"),
    Field("effective_on", "date", nullable=True),
    Field("first_name", "string", nullable=True),
    Field("last_name", "string", nullable=True),
    Field("document_type", "string", nullable=True),
    Field("document_number", "string", nullable=True),
    Field("birth_date", "string", nullable=True),
    Field("gender", "string", nullable=True),
    Field("district", "string", nullable=True),
    Field("department", "string", nullable=True),
    Field("education", "string", nullable=True),
    Field("segment", "string", nullable=True),
    Field("credit_score", "int", nullable=True),
    Field("acquisition_channel", "string", nullable=True),
    Field("registered_on", "date", nullable=True),
    Field("received_at", "timestamp_ntz"),
)

PAYMENT_FEED = _define_table(
    "feed",
    "payment_feed",
    Field("message_id", "bigint"),
    Field("txn_id", "string"),
    Field("occurred_at", "timestamp_ntz", nullable=True),
    Field("customer_id", "string", nullable=True),
    Field("product_id", "string", nullable=True),
    Field("merchant_id", "string", nullable=True),
    Field("channel_id", "string", nullable=True),
    Field("amount", "decimal(14,2)", nullable=True),
    Field("status", "string", nullable=True),
    Field("failure_reason", "string", nullable=True),
    Field("response_ms", "int", nullable=True),
    Field("received_at", "timestamp_ntz"),
)

LOAN_CONTRACTS = _define_table(
    "feed",
    "loan_contracts",
    Field("contract_no", "bigint"),
    Field("customer_id", "string", nullable=True),
    Field("product_id", "string", nullable=True),
    Field("channel_id", "string", nullable=True),
    Field("disbursed_on", "date", nullable=True),
    Field("principal", "decimal(14,2)", nullable=True),
    Field("annual_rate", "decimal(6,4)", nullable=True),
    Field("term_days", "int", nullable=True),
    Field("credit_score", "int", nullable=True),
    Field("is_refinanced", "boolean", nullable=True),
)

ARREARS_FEED = _define_table(
    "feed",
    "arrears_feed",
    Field("movement_id", "bigint"),
    Field("contract_no", "bigint"),
    Field("step_no", "int"),
    Field("dpd_delta", "int", nullable=True),
    Field("received_at", "timestamp_ntz"),
)

FEEDS = (CUSTOMER_FEED, PAYMENT_FEED, LOAN_CONTRACTS, ARREARS_FEED)
