"""Point lookups of all warehouse records for a customer, payment or loan.

No index is maintained. IDs and keys are pushed down to the Parquet scans as literals, where the Bloom filters and
customer sort order from :mod:`lendlake.sources.layout` prune nearly all row groups and pages.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlake.errors import ConfigurationError
from lendlake.functions import isin_integers
from lendlake.operators.joins import join_static_dimension, skew_aware_join, narrowed_to
from lendlake.runtime import checkpoint
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse
from lendlake.tables import CUSTOMERS, FACTS, LOANS, TRANSACTIONS, Table

# Maps each lookup kind to its table and ID column.
LOOKUP_KINDS = {
    "customer": (CUSTOMERS, "customer_id"),
    "payment": (TRANSACTIONS, "txn_id"),
    "loan": (LOANS, "loan_id"),
}

# Above this many customer keys, filter with a join instead of a list of literals.
_MAX_FILTER_LITERALS = 1_000


def _build_customer_sk_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that lets a scan skip rows whose ``customer_sk`` is not in ``keys_df``."""
    keys = [
        key
        for (key,) in keys_df.select("customer_sk")
        .distinct()
        .take(_MAX_FILTER_LITERALS + 1)
    ]
    if len(keys) > _MAX_FILTER_LITERALS:
        return lambda df: narrowed_to(df, keys_df, "customer_sk")
    return lambda df: df.filter(isin_integers("customer_sk", keys))


def _format_lookup_records(
    warehouse: Warehouse, table: Table, df: DataFrame, id_column: str
) -> DataFrame:
    if table is CUSTOMERS:
        date_column = "valid_from"
        amount = lit(None)
        status_column = "segment"
    else:
        df = join_static_dimension(
            df, warehouse.calendar, "date_sk", "cal_date", how="left"
        )
        date_column = "cal_date"
        amount = col("amount")
        status_column = "status"
    if table is LOANS:
        df = join_static_dimension(
            df, warehouse.loan_states, "state_sk", "state_id", how="left"
        )
        amount = col("balance")
        status_column = "state_id"
    return df.select(
        col(id_column).alias("lookup_id"),
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        "customer_id",
        col(date_column).alias("row_on"),
        amount.cast(TRANSACTIONS.field("amount").type).alias("amount"),
        col(status_column).alias("status"),
    )


def look_up(spark: SparkSession, source: Source, kind: str, *ids: str) -> DataFrame:
    """Return the date, amount and status of every stored row associated with the given source IDs.

    A ``customer`` lookup returns all customer versions and the rows in both fact tables that reference them. A
    ``payment`` or ``loan`` lookup returns the matching rows of its fact table. IDs must match exactly, unknown IDs
    return no rows, and missing dimension rows produce nulls.
    """
    if kind not in LOOKUP_KINDS:
        raise ConfigurationError(f"There is no kind {kind}, only {list(LOOKUP_KINDS)}.")
    warehouse, (table, id_column) = open_warehouse(spark, source), LOOKUP_KINDS[kind]
    matches = checkpoint(warehouse.table(table).filter(col(id_column).isin(*ids)))
    filter_by_customer = _build_customer_sk_filter(matches)
    if table is CUSTOMERS:
        customers, facts, how = (
            matches,
            {fact: filter_by_customer(warehouse.table(fact)) for fact in FACTS},
            "inner",
        )
    else:
        customers, facts, how = (
            filter_by_customer(warehouse.customers),
            {table: matches},
            "left",
        )
    customers = customers.select("customer_sk", "customer_id")
    joined = {
        fact: skew_aware_join(df, customers, "customer_sk", spread_by=fact.key, how=how)
        for fact, df in facts.items()
    }
    records = (
        _format_lookup_records(warehouse, *item, id_column)
        for item in ({table: matches} | joined).items()
    )
    return reduce(DataFrame.union, records).select(lit(kind).alias("kind"), "*")
