"""Data quality audits that report constraint and business rule violations in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, explode, zeroifnull

from lendlake import tables
from lendlake.functions import all_matches
from lendlake.functions.arithmetic import share_of_total, total
from lendlake.functions.credit import loan_state, risk_level
from lendlake.operators.constraints import count_violations, build_constraint_rules
from lendlake.operators.counting import count_rows
from lendlake.operators.history import with_next_version
from lendlake.operators.joins import join_static_dimension, skew_aware_join
from lendlake.runtime import map_concurrently
from lendlake.sources.extracts import require_columns
from lendlake.sources.warehouse import Source, open_warehouse


def warehouse_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of every declared key, foreign key, not-null and text length constraint."""
    warehouse = open_warehouse(spark, source, verify=True)
    map_concurrently(
        spark,
        lambda table: require_columns(warehouse.table(table), table),
        tables.WAREHOUSE_TABLES,
    )
    return count_violations(
        build_constraint_rules(*tables.WAREHOUSE_TABLES), warehouse.table
    )


def warehouse_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each warehouse table, plus a ``total`` row with their sum."""
    warehouse = open_warehouse(spark, source)
    counts = count_rows(
        {table.name: warehouse.table(table) for table in tables.WAREHOUSE_TABLES},
        "table_name",
    )
    return (
        counts.rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna({"table_name": "total"})
    )


def customer_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per overlap, gap, reversed interval or incorrect current flag in the SCD2 customer history."""
    customers = open_warehouse(spark, source).customers
    invalid_current_counts = (
        customers.groupBy("customer_id")
        .agg(count_if("is_current").alias("current_versions"))
        .filter(col("current_versions") != 1)
    )
    versions = skew_aware_join(
        with_next_version(customers, "valid_to", "is_current"),
        invalid_current_counts,
        "customer_id",
        spread_by="customer_sk",
        skew_of=customers,
    )
    valid_to = col("valid_to")
    next_valid_from = col("next.valid_from")
    is_current = col("is_current")
    checks = {
        "overlap": next_valid_from.isNotNull()
        & (valid_to.isNull() | (valid_to >= next_valid_from)),
        "gap": datediff(next_valid_from, valid_to) > 1,
        "reversed_interval": valid_to < col("valid_from"),
        "flag_mismatch": is_current == valid_to.isNotNull(),
        "several_current": is_current & (col("current_versions") > 1),
        "no_current": next_valid_from.isNull() & (col("current_versions") == 0),
    }
    return versions.select(
        "customer_sk", explode(all_matches(checks)).alias("problem"), "customer_id"
    )


def risk_level_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count current customers by manually assigned risk level and the level derived from their credit score."""
    return (
        open_warehouse(spark, source)
        .current_customers.groupBy(
            "risk_level", risk_level("credit_score").alias("score_level")
        )
        .agg(count("*").alias("customers"))
        .withColumn("share_of_level", share_of_total("customers", "risk_level"))
    )


def loan_state_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count snapshots by stored state and the state expected from their arrears, with the provision shortfall.

    A snapshot counts as paid if it has no balance or arrears and was not written off. Every snapshot is included:
    those whose state is missing from the catalog have a null ``stored_state`` and a stored provision of zero.
    """
    warehouse = open_warehouse(spark, source)
    is_written_off = col("is_written_off")
    is_paid = (col("balance") == 0) & (col("dpd") <= 0) & ~is_written_off
    states = warehouse.loan_states
    rate = col("provision_rate")
    stored_columns = (col("state_id").alias("stored_state"), rate.alias("stored_rate"))
    state_pairs = (
        join_static_dimension(
            warehouse.loans, states, "state_sk", *stored_columns, how="left"
        )
        .groupBy(
            "stored_state",
            "stored_rate",
            loan_state("dpd", is_paid, is_written_off).alias("due_state"),
        )
        .agg(count("*").alias("snapshots"), total("balance"))
    )
    expected_states = states.withColumnRenamed("state_id", "due_state")
    state_pairs = join_static_dimension(
        state_pairs, expected_states, "due_state", rate.alias("due_rate"), how="left"
    )
    rate_diff = (zeroifnull("due_rate") - zeroifnull("stored_rate")).cast(
        "decimal(6,4)"
    )
    shortfall = (col("balance") * rate_diff).cast("decimal(30,6)")
    return state_pairs.select(
        "stored_state",
        "due_state",
        "snapshots",
        "balance",
        shortfall.alias("provision_shortfall"),
    )
