"""Create and initialize a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lendlake import tables
from lendlake.loads.load import loading
from lendlake.operators.constraints import conform_to_schema
from lendlake.operators.counting import count_rows
from lendlake.runtime import map_concurrently, new_scratch_path, create_small_df
from lendlake.sources.catalog import qualified_table_name, register_tables
from lendlake.sources.seeds import get_sector_rates, build_seed_warehouse
from lendlake.sources.warehouse import Source, open_warehouse
from lendlake.tables import Table

_DRY_RUN_PREFIX = "dry_run_"


def create_warehouse(
    spark: SparkSession, location: str, seeds: Source | None = None, prefix: str = ""
) -> None:
    """Create the ``dim`` and ``fact`` namespaces if missing, and create or replace their eight tables at ``location``.

    Channels and loan states are copied from ``seeds`` and the other tables are left empty. Without ``seeds``, the
    default channels, loan states, products and sector rates are loaded. Existing data at the location remains in its
    earlier releases.

    :param prefix: prepended to both namespace names so that one Spark catalog can hold multiple warehouses.
    """
    seed_warehouse = (
        build_seed_warehouse(spark)
        if seeds is None
        else open_warehouse(spark, seeds, verify=True)
    )
    seeded_tables = (
        (*tables.STATIC_DIMENSIONS, tables.PRODUCTS)
        if seeds is None
        else tables.STATIC_DIMENSIONS
    )

    def create_table(table: Table) -> None:
        df = seed_warehouse.table(table) if table in seeded_tables else spark.range(0)
        load.replace(table, conform_to_schema(df, table))

    with loading(spark, location) as load:
        map_concurrently(spark, create_table, tables.WAREHOUSE_TABLES)
        if seeds is None:
            load.draft.replace("dim/sector_rates", get_sector_rates(spark))
    register_tables(load.draft, prefix)


def describe_warehouse(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per warehouse column registered in the Spark catalog, with its table's row count."""
    table_dfs = {
        table: spark.table(qualified_table_name(table, prefix))
        for table in tables.WAREHOUSE_TABLES
    }
    column_metadata = [
        (table.namespace, table.name, name, ordinal, data_type)
        for table, df in table_dfs.items()
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    metadata_df = create_small_df(
        spark,
        column_metadata,
        "namespace_name string, table_name string, column_name string, ordinal int, data_type string",
    )
    row_counts_df = count_rows(
        {table.name: df for table, df in table_dfs.items()}, "table_name"
    )
    return metadata_df.join(row_counts_df, "table_name").select(
        *metadata_df.columns, "row_count"
    )


def warehouse_create(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the setup with seed data from ``source``: deploy twice to one scratch path and describe the result."""
    location = new_scratch_path(spark, "dry-run")
    seeds = open_warehouse(spark, source, verify=True)
    for _ in range(2):
        create_warehouse(spark, location, seeds, _DRY_RUN_PREFIX)
    return describe_warehouse(spark, _DRY_RUN_PREFIX)
