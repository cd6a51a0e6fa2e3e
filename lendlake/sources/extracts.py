"""Read extracts: directories in which an upstream system delivers each table or feed as ``<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lendlake.errors import InputError
from lendlake.tables import Table


def extract_path(extract_dir: str, table: Table) -> str:
    return f"{extract_dir.rstrip('/')}/{table.name}.parquet"


def _open(reader: DataFrameReader, extract_dir: str, table: Table) -> DataFrame:
    try:
        return reader.parquet(extract_path(extract_dir, table))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"{extract_dir} has no table {table.name}.") from error
        raise


def require_columns(df: DataFrame, table: Table) -> None:
    missing_cols = [
        field.name for field in table.delivered if field.name not in df.columns
    ]
    if missing_cols:
        raise InputError(
            f"Table {table.name} lacks the columns {', '.join(missing_cols)}."
        )


def read_extract(
    spark: SparkSession, extract_dir: str, table: Table, verify: bool = True
) -> DataFrame:
    """Read a table with its declared schema.

    Spark fills columns missing from the files with nulls. ``verify`` checks a Parquet footer and fails instead.
    """
    if verify:
        require_columns(_open(spark.read, extract_dir, table), table)
    return _open(spark.read.schema(table.schema), extract_dir, table)
