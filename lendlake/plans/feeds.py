"""Standard load: ingest all four feeds into the warehouse and publish them as a single release."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake import tables
from lendlake.functions.dates import REPORTING_DATE
from lendlake.loads import calendar, customers, loans, payments
from lendlake.loads.load import LoadContext, loading
from lendlake.loads.validation import require_integrity
from lendlake.operators.constraints import build_constraint_rules
from lendlake.operators.counting import count_rows
from lendlake.runtime import run_concurrently
from lendlake.sources.extracts import read_extract
from lendlake.sources.releases import Release
from lendlake.sources.warehouse import Warehouse
from lendlake.tables import Table

_SUMMARY_TABLE_PREFIXES = ("dim/", "fact/", "quarantine/")


def _load_customers(load: LoadContext, feed: DataFrame) -> None:
    is_valid = customers.validation_status() == customers.ACCEPTED
    invalid_df = feed.filter(~is_valid).withColumn(
        "reason", customers.validation_status()
    )
    run_concurrently(
        load.spark,
        lambda: customers.merge_customers(load, feed.filter(is_valid)),
        lambda: load.accumulate(
            "quarantine/unfit_customer_changes", invalid_df, "change_id"
        ),
    )


def _read_added_rows(
    load: LoadContext, previous_release: Release, fact: Table
) -> DataFrame:
    """Return the rows added to a fact table, scanning only the folders written by this load."""
    stored = load.draft.stored(fact.path)
    old_folders = set(previous_release.stored(fact.path).folders)
    written_df = load.draft.scan(
        stored._replace(
            folders=[folder for folder in stored.folders if folder not in old_folders]
        )
    )
    return written_df.filter(
        col(fact.key) >= Warehouse.of_release(previous_release).next_key(fact)
    )


def _validate_keys(load: LoadContext, previous_release: Release) -> None:
    """Validate key constraints on all dimensions and new fact rows. Required columns are checked at write time.

    Other violations in existing rows predate this load and do not block it. Text length violations do not either.
    """
    added_rows = {
        fact: _read_added_rows(load, previous_release, fact) for fact in tables.FACTS
    }
    rules = [
        rule
        for rule in build_constraint_rules(*tables.WAREHOUSE_TABLES)
        if not rule.condition
    ]
    require_integrity(
        rules, lambda table: added_rows[table] if table.is_fact else load.table(table)
    )


def _compare_row_counts(before: Release, after: Release) -> DataFrame:
    def get_row_counts(release: Release, column: str) -> DataFrame:
        table_dfs = {
            name: release.read(name)
            for name in release.tables
            if name.startswith(_SUMMARY_TABLE_PREFIXES)
        }
        return count_rows(table_dfs, "table_name").withColumnRenamed(
            "row_count", column
        )

    return (
        get_row_counts(before, "rows_before")
        .join(get_row_counts(after, "rows_after"), "table_name", "right")
        .fillna(0)
    )


def warehouse_build_from_feeds(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    run_id: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Extend the calendar, merge customers, load payments and loans, then validate and publish the release.

    The feeds in ``source`` may overlap with earlier deliveries. Restarting with the same ``run_id`` skips the steps
    that the interrupted run completed. After the load, every fact row has its first-event flag populated. Returns the
    row count of each warehouse and quarantine table before and after the load.

    :param as_of: cutoff date for loan snapshots. The calendar is extended to the end of the following year.
    """
    changes, messages, contracts, movements = (
        read_extract(spark, source, feed) for feed in tables.FEEDS
    )
    with loading(spark, location, dry_run_from=source, run_id=run_id) as load:
        previous_release = Release(spark, load.draft.location, load.draft.number - 1)
        last_day = date(as_of.year + 1, 12, 31)
        load.require_values(tables.CALENDAR)
        load.require_values(
            tables.CUSTOMERS, col("customer_sk") >= load.next_key(tables.CUSTOMERS)
        )
        run_concurrently(
            spark,
            lambda: load.step(
                "calendar", calendar.extend_calendar, calendar.FIRST_DAY, last_day
            ),
            lambda: load.step("customers", _load_customers, changes),
        )
        run_concurrently(
            spark,
            lambda: load.step("payments", payments.load_payments, messages),
            lambda: load.step("loans", loans.load_loans, contracts, movements, as_of),
        )
        _validate_keys(load, previous_release)
    return _compare_row_counts(previous_release, load.draft)
