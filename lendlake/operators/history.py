"""Build SCD Type 2 customer history from a change feed.

A version is valid from ``valid_from`` to ``valid_to`` inclusive; the current version has a null ``valid_to``. Changes
are deduplicated to one per customer and day before the versioning windows run, so a window partition has at most one
row per day, even for a customer who accounts for a third of the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    first,
    isnull,
    lag,
    lead,
    nvl2,
    struct,
)

from lendlake.functions import first_match
from lendlake.functions.credit import clamp_score
from lendlake.operators.ordering import with_lag_lead
from lendlake.operators.picking import last_per_key

# A change to any of these columns creates a new version.
TRACKED_COLUMNS = ("segment", "credit_score")
# These columns are carried forward from the previous version.
UNTRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "document_type",
    "document_number",
    "birth_date",
    "gender",
    "district",
    "department",
    "education",
    "acquisition_channel",
    "registered_on",
)
VERSION_ORDER = ("valid_from", "customer_sk")


def change_rejection_reason() -> Column:
    """Return the rejection reason for a feed record, or null if the record is valid."""
    return first_match(
        {
            "missing_effective_on": isnull("effective_on"),
            "missing_segment": isnull("segment"),
        }
    )


def get_latest_daily_changes(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid record per customer and day, with its credit score clamped. Keeps the feed schema."""
    latest_df = last_per_key(
        feed_df.filter(change_rejection_reason().isNull()),
        ["customer_id", "effective_on"],
        ["change_id"],
    )
    return latest_df.withColumn("credit_score", clamp_score("credit_score"))


def with_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Add validity intervals to changes that start a version. Each ends the day before the customer's next one."""
    next_start = lead("effective_on").over(
        Window.partitionBy("customer_id").orderBy("effective_on")
    )
    validity_columns = {
        "valid_to": date_sub(next_start, 1),
        "is_current": next_start.isNull(),
    }
    return changes_df.withColumns(validity_columns).withColumnRenamed(
        "effective_on", "valid_from"
    )


def build_versions(changes_df: DataFrame) -> DataFrame:
    """Build the full history from :func:`get_latest_daily_changes`, dropping changes that alter no tracked column."""
    state = struct(*TRACKED_COLUMNS)
    prev_state = lag(state).over(
        Window.partitionBy("customer_id").orderBy("effective_on")
    )
    return with_validity_intervals(
        changes_df.withColumn("_opens", ~state.eqNullSafe(prev_state))
        .filter("_opens")
        .drop("_opens")
    )


def classify_changes(changes_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare the output of :func:`get_latest_daily_changes` with each customer's latest stored version (the head).

    A change with a null ``reason`` starts a new version. It gets ``head_sk`` and inherits the untracked attributes of
    the head or, for a new customer, of the customer's first change.
    """
    head = col("head")
    state = struct(*TRACKED_COLUMNS)
    latest_versions_df = last_per_key(
        history_df, ["customer_id"], VERSION_ORDER
    ).select(
        "customer_id",
        struct(*VERSION_ORDER, state.alias("state"), *UNTRACKED_COLUMNS).alias("head"),
    )
    window = Window.partitionBy("customer_id", "_is_stale").orderBy("effective_on")
    prev_state = coalesce(lag(state).over(window), head["state"])
    skip_reasons = {
        "not_after_head": col("_is_stale"),
        "no_change": state.eqNullSafe(prev_state),
    }
    return (
        changes_df.join(latest_versions_df, "customer_id", "left")
        .withColumn("_is_stale", col("effective_on") <= head["valid_from"])
        .select(
            "change_id",
            "customer_id",
            "effective_on",
            *TRACKED_COLUMNS,
            *(
                nvl2(head, head[name], first(name).over(window)).alias(name)
                for name in UNTRACKED_COLUMNS
            ),
            head["customer_sk"].alias("head_sk"),
            first_match(skip_reasons).alias("reason"),
        )
    )


def close_latest_versions(
    history_df: DataFrame, new_versions_df: DataFrame
) -> DataFrame:
    """Expire each superseded latest version in the history on the day before the customer's first new version."""
    end_dates_df = new_versions_df.groupBy(col("head_sk").alias("customer_sk")).agg(
        date_sub(F.min("valid_from"), 1).alias("_end")
    )
    updates = {
        "valid_to": coalesce("_end", "valid_to"),
        "is_current": col("is_current") & isnull("_end"),
    }
    return (
        history_df.join(end_dates_df, "customer_sk", "left")
        .withColumns(updates)
        .drop("_end")
    )


def with_next_version(customers_df: DataFrame, *columns: str) -> DataFrame:
    """Select each version's keys, start date and ``columns``, plus a ``next`` struct for the following version."""
    versions_df = customers_df.select("customer_id", *VERSION_ORDER, *columns)
    return with_lag_lead(
        versions_df,
        "customer_id",
        VERSION_ORDER,
        struct("valid_from", *columns),
        {"next": 1},
    )
