"""Load the SCD Type 2 customer dimension from its change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from lendlake.errors import LoadRejectedError
from lendlake.functions import first_match
from lendlake.functions.credit import risk_level_with_default
from lendlake.functions.dates import parse_date_strict
from lendlake.loads.load import LoadContext, loading
from lendlake.operators import history
from lendlake.operators.constraints import conform_to_schema, too_long
from lendlake.operators.joins import narrowed_to
from lendlake.operators.ordering import number_rows
from lendlake.runtime import checkpoint, run_concurrently
from lendlake.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from lendlake.sources.extracts import read_extract
from lendlake.tables import CUSTOMER_FEED, CUSTOMERS

ACCEPTED = "accepted"

_APPLIED_CHANGES_TABLE = "audit/applied_customer_changes"
_IGNORED_CHANGES_TABLE = "quarantine/ignored_customer_changes"
_KEY_SORT_COLUMNS = ("customer_id", "valid_from")
_VERSION_COLUMNS = (
    "customer_sk",
    "customer_id",
    "valid_from",
    "valid_to",
    "is_current",
    "segment",
    "credit_score",
)


def validation_status() -> Column:
    """Validate a feed record against the customer schema, returning ``accepted``, ``missing_value`` or ``too_long``."""
    feed_columns = {field.name for field in CUSTOMER_FEED.fields}
    shared_fields = [field for field in CUSTOMERS.fields if field.name in feed_columns]
    required_columns = [
        "change_id",
        "effective_on",
        *(field.name for field in shared_fields if not field.nullable),
    ]
    rejection_rules = {
        "missing_value": expr(
            " or ".join(f"{name} is null" for name in required_columns)
        ),
        "too_long": expr(
            " or ".join(too_long(field) for field in shared_fields if field.length)
        ),
    }
    return first_match(rejection_rules, otherwise=ACCEPTED)


def take_in_customer_files(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage the customer records from a directory of CSV files, and quarantine those that fail validation.

    Returns every distinct record conformed to the customer schema, with its ``change_id`` and ``verdict``.
    """
    records = read_csv(
        spark, source, CUSTOMER_FEED.schema, keep_damaged=True
    ).distinct()
    validated = records.withColumns(
        {
            "verdict": when(isnotnull(CORRUPT_RECORD_COLUMN), "damaged").otherwise(
                validation_status()
            ),
            "birth_date": parse_date_strict("birth_date"),
            "risk_level": risk_level_with_default("credit_score"),
            "valid_from": col("effective_on"),
        }
    )
    conformed = conform_to_schema(
        validated,
        CUSTOMERS,
        "change_id",
        "received_at",
        "verdict",
        CORRUPT_RECORD_COLUMN,
    )
    with loading(spark, location) as load:
        stored_records = load.triage(
            "customer_records", conformed, col("verdict") == ACCEPTED
        )
    return stored_records


def _get_daily_changes(feed: DataFrame) -> DataFrame:
    return history.get_latest_daily_changes(feed).withColumn(
        "birth_date", parse_date_strict("birth_date")
    )


def _to_dimension_rows(versions: DataFrame) -> DataFrame:
    return conform_to_schema(
        versions.withColumn("risk_level", risk_level_with_default("credit_score")),
        CUSTOMERS,
    )


def rebuild_customers(load: LoadContext, feed: DataFrame) -> None:
    """Rebuild the dimension from the change feed, assigning surrogate keys from 1."""
    load.require_no_facts(CUSTOMERS)
    rejected_changes = (
        feed.withColumn("reason", history.change_rejection_reason())
        .filter(isnotnull("reason"))
        .distinct()
    )

    def write_dimension() -> None:
        versions = number_rows(
            history.build_versions(_get_daily_changes(feed)),
            _KEY_SORT_COLUMNS,
            "customer_sk",
        )
        load.replace(CUSTOMERS, _to_dimension_rows(versions))

    run_concurrently(
        load.spark,
        write_dimension,
        lambda: load.quarantine("customer_changes", rejected_changes),
    )


def customer_dimension_build(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the full customer history from the change feed, with risk levels and consecutive surrogate keys."""
    with loading(spark, location) as load:
        rebuild_customers(load, read_extract(spark, source, CUSTOMER_FEED))
    return load.customers.select(*_VERSION_COLUMNS, "risk_level", "district")


def _classify_changes(feed: DataFrame, existing_versions: DataFrame) -> DataFrame:
    return history.classify_changes(
        _get_daily_changes(feed), narrowed_to(existing_versions, feed, "customer_id")
    )


def _get_ignored_changes(feed: DataFrame, classified_changes: DataFrame) -> DataFrame:
    """Return the feed records that did not create a version, each with a ``reason``.

    Valid records that are missing from ``classified_changes`` were superseded by a later change on the same day.
    """
    outcomes = classified_changes.select(
        "change_id", coalesce("reason", lit("applied")).alias("reason")
    )
    return (
        feed.distinct()
        .join(outcomes, "change_id", "left")
        .withColumn(
            "reason",
            coalesce("reason", history.change_rejection_reason(), lit("superseded")),
        )
        .filter(col("reason") != "applied")
    )


def merge_customers(load: LoadContext, feed: DataFrame) -> None:
    """Apply an SCD Type 2 merge: close the versions that the feed supersedes and append the new ones.

    Every change is recorded once, either with the surrogate key of the version it created or with the reason it was
    ignored. Only partitions of customers in the feed are compared, and only those with new versions are rewritten.
    """
    existing_versions = load.rows_in(CUSTOMERS, load.partitions_of(CUSTOMERS, feed))
    classified_changes = checkpoint(_classify_changes(feed, existing_versions))
    ignored_changes = load.unseen(
        _get_ignored_changes(feed, classified_changes),
        "change_id",
        _APPLIED_CHANGES_TABLE,
        _IGNORED_CHANGES_TABLE,
    )

    def write_dimension() -> None:
        accepted_changes = history.with_validity_intervals(
            classified_changes.filter(isnull("reason"))
        )
        new_versions = number_rows(
            accepted_changes,
            _KEY_SORT_COLUMNS,
            "customer_sk",
            start=load.next_key(CUSTOMERS),
        )
        if partitions := load.partitions_of(CUSTOMERS, new_versions):
            updated_history = history.close_latest_versions(
                load.rows_in(CUSTOMERS, partitions), new_versions
            )
            load.overwrite(
                CUSTOMERS,
                partitions,
                updated_history.unionByName(
                    _to_dimension_rows(new_versions), allowMissingColumns=True
                ),
            )
            load.draft.append(
                _APPLIED_CHANGES_TABLE, new_versions.select("change_id", "customer_sk")
            )

    run_concurrently(
        load.spark,
        write_dimension,
        lambda: load.draft.append(_IGNORED_CHANGES_TABLE, ignored_changes),
    )


def customer_dimension_merge(
    spark: SparkSession, source: str, location: str | None = None, recheck: bool = True
) -> DataFrame:
    """Merge the change feed into the existing customer history, and return the full history.

    :param recheck: verify idempotency, publishing only if merging the same changes again would be a no-op.
    """
    feed = read_extract(spark, source, CUSTOMER_FEED)
    with loading(spark, location, dry_run_from=source) as load:
        merge_customers(load, feed)
        if (
            recheck
            and _classify_changes(feed, load.customers).filter(isnull("reason")).count()
        ):
            raise LoadRejectedError(
                "Merging the customer changes again would open further versions."
            )
    return load.customers.select(*_VERSION_COLUMNS, "district")
