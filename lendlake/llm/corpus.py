"""Corpus table reader and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from lendlake.sources.files import Folder

WHITE_SPACE = " \t\n\v\f\r"

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning it if it exceeds one split but is too small to use all cores."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = Folder(spark, path).size()
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if _MIN_SPLIT_BYTES < size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(
    rows: DataFrame, *extra_cols: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Select only the id (as a long), the sanitized text and ``extra_cols``, to avoid column name collisions."""
    return rows.select(
        col(id_column).cast("long").alias(id_column),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    With Spark's default, each task can hold several copies of a 64 MB batch in off-heap memory that Spark doesn't track.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def prepare_texts_for_python(
    rows: DataFrame, *extra_cols: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Configure the Arrow batch size and apply :func:`select_id_and_text`, for operators that run in Python workers."""
    configure_arrow_batch_size(rows.sparkSession)
    return select_id_and_text(rows, *extra_cols, id_column=id_column)


def row_key() -> Column:
    """Hash doc_id and text into a join key that matches results to their rows even if ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), sanitize_text())


def wrap_rows(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid collisions with ``extra_cols``, and add its hash as ``content``."""
    # Hash the struct as one value. Hashing its fields would make Spark infer constraints for every subset of them.
    is_hashable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes
    )
    content_hash = xxhash64(col("row") if is_hashable else col("row").cast("string"))
    return rows.select(struct("*").alias("row"), *extra_cols).withColumn(
        "content", content_hash
    )


def unwrap_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and append ``extra_cols``, replacing any with the same name."""
    original_cols = {
        name: col("row")[name]
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    }
    return rows.select(
        *(column.alias(name) for name, column in (original_cols | extra_cols).items())
    )
