"""Table maintenance: deduplicate transactions, repair customer keys and refresh customer attributes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, zeroifnull

from lendlake.functions.arithmetic import MONEY
from lendlake.functions.dates import REPORTING_DATE, age_in_years, month_label
from lendlake.loads.first_events import FLAGS, merge_flagged
from lendlake.loads.load import LoadContext, loading
from lendlake.operators.joins import join_static_dimension, skew_aware_join
from lendlake.operators.timeline import Timeline
from lendlake.runtime import checkpoint, map_concurrently
from lendlake.sources.warehouse import Warehouse
from lendlake.tables import CUSTOMERS, FACTS, TRANSACTIONS, Table

# Downstream databases store ages as unsigned 8-bit integers.
AGE_RANGE = (0, 255)


def deduplicate_transactions(load: LoadContext) -> DataFrame:
    """Keep the most recently loaded row per ``txn_id``. Move the duplicates to an audit table and return them."""
    transactions = load.transactions
    latest_keys = (
        transactions.groupBy("txn_id")
        .agg(F.max("txn_sk").alias("kept_txn_sk"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_older = col("txn_sk") < col("kept_txn_sk")
    duplicates = skew_aware_join(
        transactions,
        latest_keys,
        "txn_id",
        where=is_older,
        how="inner",
        spread_by="txn_sk",
    )
    removed = load.audit("removed_transactions", duplicates)
    if FLAGS[TRANSACTIONS] in transactions.columns:
        merge_flagged(load, TRANSACTIONS, removed=removed)
    else:
        load.delete(TRANSACTIONS, removed)
    return removed


def transaction_repeat_cleanup(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Delete duplicate transactions, and report the kept and removed row counts and amounts per month."""
    with loading(spark, location, dry_run_from=source) as load:
        removed = deduplicate_transactions(load)
    rows = load.transactions.select(
        "date_sk", "amount", lit("kept").alias("fate")
    ).union(removed.select("date_sk", "amount", lit("removed")))
    measures = []
    for outcome in ("kept", "removed"):
        has_outcome = col("fate") == outcome
        measures.append(count_if(has_outcome).alias(f"{outcome}_rows"))
        measures.append(
            zeroifnull(F.sum(when(has_outcome, col("amount"))))
            .cast(MONEY)
            .alias(f"{outcome}_amount")
        )
    return (
        join_static_dimension(
            rows,
            load.calendar,
            "date_sk",
            month_label("cal_date").alias("month_label"),
            how="left",
        )
        .fillna({"month_label": "unknown"})
        .groupBy("month_label")
        .agg(*measures)
    )


def repair_customer_keys(
    load: LoadContext, fact: Table, timeline: Timeline
) -> DataFrame:
    """Point each fact row at the customer version valid on its date, and return the rows that were mismatched.

    A row whose customer has no version on that date keeps its key and is returned with a null ``new_customer_sk``.
    """
    rows = load.table(fact)
    versions = load.customers.select(
        "customer_sk", "customer_id", "valid_from", "valid_to"
    )
    is_outside_validity = (col("cal_date") < col("valid_from")) | (
        col("cal_date") > col("valid_to")
    )
    joined = skew_aware_join(
        load.dated(rows, "cal_date"),
        versions,
        "customer_sk",
        how="inner",
        spread_by=fact.key,
        skew_of=rows,
    )
    required_columns = (fact.key, "date_sk", "cal_date", "customer_sk", "customer_id")
    mismatched = checkpoint(
        joined.filter(is_outside_validity).select(*required_columns)
    )
    audit_rows = load.draft.replace(
        f"audit/misplaced_{fact.name}",
        timeline.resolve(mismatched, "cal_date", "new_customer_sk", spread_by=fact.key),
    )
    repairs = audit_rows.filter(isnotnull("new_customer_sk"))
    load.update(
        fact,
        repairs.select(
            fact.key, "date_sk", col("new_customer_sk").alias("customer_sk")
        ),
    )
    return audit_rows.select(
        lit(fact.name).alias("table_name"),
        col(fact.key).alias("fact_sk"),
        col("customer_sk").alias("old_customer_sk"),
        "new_customer_sk",
    )


def fact_version_repair(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Repair rows in both fact tables that reference a customer version that was not valid on their date."""
    with loading(spark, location, dry_run_from=source) as load:
        timeline = Timeline(load.customers, load.calendar_span())
        transactions, loans = map_concurrently(
            spark, lambda fact: repair_customer_keys(load, fact, timeline), FACTS
        )
    return transactions.union(loans)


def _get_first_transaction_dates(warehouse: Warehouse, as_of: date) -> DataFrame:
    return (
        warehouse.dated(warehouse.transactions, "cal_date")
        .filter(col("cal_date") <= as_of)
        .groupBy("customer_sk")
        .agg(F.min("cal_date").alias("first_txn_on"))
        .join(warehouse.customers.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id")
        .agg(F.min("first_txn_on").alias("first_txn_on"))
    )


def refresh_customer_attributes(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Overwrite ``age`` and ``first_txn_on`` on every customer version as of a date, and return the dimension.

    Both are SCD Type 1 attributes, so no new version is created. Ages outside 0 to 255 become null. All versions of a
    customer share the date of their first transaction of any status. Versions created later get both attributes at
    the next refresh.
    """
    age = age_in_years("birth_date", as_of)
    with loading(spark, location, dry_run_from=source) as load:
        versions = load.customers.drop("age", "first_txn_on").withColumn(
            "age", when(age.between(*AGE_RANGE), age)
        )
        first_txn_dates = _get_first_transaction_dates(load, as_of)
        load.replace(
            CUSTOMERS,
            skew_aware_join(
                versions, first_txn_dates, "customer_id", spread_by="customer_sk"
            ),
        )
    return load.customers


def customer_attribute_refresh(
    spark: SparkSession,
    source: str,
    as_of_dates: tuple[date, date] = (date(2023, 12, 31), REPORTING_DATE),
) -> DataFrame:
    """Refresh a scratch copy of the customer dimension for two dates in turn, and return both results side by side."""
    with loading(spark, None, dry_run_from=source) as scratch_load:
        location = scratch_load.draft.location
    earlier, later = (
        refresh_customer_attributes(spark, source, location, as_of)
        for as_of in as_of_dates
    )
    attributes = ("age", "first_txn_on")
    previous = earlier.select(
        "customer_sk", *(col(name).alias(f"previous_{name}") for name in attributes)
    )
    current = later.select(
        "customer_sk",
        "customer_id",
        "valid_from",
        "valid_to",
        "is_current",
        *attributes,
    )
    return current.join(previous, "customer_sk")
