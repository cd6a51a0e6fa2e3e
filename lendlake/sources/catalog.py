"""Register the stored warehouse in the Spark catalog for SQL access.

A partitioned table is registered with all its partitions as ``<name>_partitions``. Spark puts partition columns last,
so a view under the table's own name restores the declared schema. Partition pruning still works through the view, for
both filters and joins.
"""

import hashlib

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake import tables
from lendlake.errors import ConfigurationError, InputError
from lendlake.sources.layout import partition_column
from lendlake.sources.releases import Release, StoredTable
from lendlake.tables import Table

_CONTENT_HASH_PROPERTY = "lendlake.contents"


def qualified_table_name(table: Table, prefix: str = "") -> str:
    return f"`{prefix}{table.namespace}`.`{table.name}`"


def build_constraint_properties(table: Table) -> dict[str, str]:
    """Return the constraints as table properties. Spark only records them; the constraint check enforces them."""
    constraints = {
        "primary_key": [table.key],
        "foreign_keys": [
            f"{field.name} -> {field.parent.name}.{field.parent.key}"
            for field in table.foreign_keys
        ],
        "not_null": [field.name for field in table.delivered if not field.nullable],
        "max_lengths": [
            f"{field.name} <= {field.length}" for field in table.fields if field.length
        ],
        "defaults": [
            f"{field.name} = {field.default}" for field in table.fields if field.default
        ],
        "computed": [
            f"{field.name} = {field.formula}" for field in table.fields if field.formula
        ],
    }
    return {
        f"lendlake.{kind}": ", ".join(items)
        for kind, items in constraints.items()
        if items
    }


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(release: Release, folders: list[str]) -> str:
    """Return the path of a single directory, or a glob pattern matching several."""
    folders = [folder.removeprefix(f"{release.location}/") for folder in folders]
    return f"{release.location}/{folders[0] if len(folders) == 1 else '{' + ','.join(folders) + '}'}"


def _get_registered_hash(spark: SparkSession, name: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _CONTENT_HASH_PROPERTY
    )


def _unregister_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type == "VIEW" and _get_registered_hash(spark, name):
        spark.sql(f"DROP VIEW {name}")
    else:
        raise ConfigurationError(
            f"{name} exists and owns its data or definition; choose another namespace prefix."
        )


def _register_partitions(release: Release, table: Table, name: str) -> None:
    spark = release.spark
    stored_table = release.stored(table.path)
    partition_col = partition_column(stored_table.partition_by)
    hidden_cols_ddl = (
        "`write` string"
        if partition_col == stored_table.partition_by
        else f"`write` string, {partition_col} bigint"
    )
    _unregister_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({stored_table.schema}, {hidden_cols_ddl}) USING parquet PARTITIONED BY (`write`, {partition_col}) "
        f"LOCATION {sql_literal(f'{release.location}/{table.path}')}"
    )

    def build_partition_clause(folder: str) -> str:
        write_id, value = (part.partition("=")[2] for part in folder.split("/")[-2:])
        return f"PARTITION (`write` = '{write_id}', {partition_col} = '{value}') LOCATION {sql_literal(folder)}"

    if stored_table.folders:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, stored_table.folders))}"
        )


def _compute_content_hash(stored_table: StoredTable) -> str:
    return hashlib.sha256(repr(stored_table).encode()).hexdigest()


def _register_table(release: Release, table: Table, prefix: str) -> None:
    spark = release.spark
    name = qualified_table_name(table, prefix)
    stored_table = release.stored(table.path)
    if spark.catalog.tableExists(name) and _get_registered_hash(
        spark, name
    ) == _compute_content_hash(stored_table):
        return
    properties = build_constraint_properties(table) | {
        _CONTENT_HASH_PROPERTY: _compute_content_hash(stored_table)
    }
    properties_clause = f"TBLPROPERTIES ({', '.join(' = '.join(map(sql_literal, item)) for item in properties.items())})"
    _unregister_table(spark, name)
    if stored_table.partition_by:
        partitions_table = f"`{prefix}{table.namespace}`.`{table.name}_partitions`"
        _register_partitions(release, table, partitions_table)
        columns = ", ".join(
            f"`{column}`" for column in StructType.fromDDL(stored_table.schema).names
        )
        spark.sql(
            f"CREATE VIEW {name} {properties_clause} AS SELECT {columns} FROM {partitions_table}"
        )
    else:
        location = sql_literal(table_location(release, stored_table.folders))
        spark.sql(
            f"CREATE TABLE {name} ({stored_table.schema}) USING parquet LOCATION {location} {properties_clause}"
        )


def register_tables(release: Release, prefix: str = "") -> None:
    """Register ``<prefix>dim.*`` and ``<prefix>fact.*``, pinned to a release and intended for reading only.

    Only tables whose contents changed are re-registered. They are external tables, so no data files are modified.
    """
    if not release.number:
        raise InputError(f"{release.location} holds no stored warehouse.")
    for namespace in sorted({table.namespace for table in tables.WAREHOUSE_TABLES}):
        location = sql_literal(f"{release.location}/_namespaces/{namespace}")
        release.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{prefix}{namespace}` LOCATION {location}"
        )
    for table in tables.WAREHOUSE_TABLES:
        _register_table(release, table, prefix)


def run_sql(
    spark: SparkSession, location: str, query: str, prefix: str = ""
) -> DataFrame:
    """Run a SQL query against ``dim.*`` and ``fact.*`` as of the last completed load.

    Filtering on ``date_sk``, directly or by joining a filtered calendar, prunes the fact partitions to those days.
    Statements other than queries are rejected, since writing to a table's directories would corrupt its releases.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            query.strip().rstrip(";")
        )
    except ParseException as error:
        raise ConfigurationError(f"This is no query: {error}") from error
    register_tables(Release(spark, location), prefix)
    return spark.sql(query)
