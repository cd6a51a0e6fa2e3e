"""A job's intermediate tables, kept on shared storage so that they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lendlake.runtime import checkpoint, new_scratch_path, session_settings

# Makes Spark delete an action's shuffle files as soon as it ends, rather than at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the ``with`` block ends.

    A written table cuts lineage as a checkpoint does, but is columnar and has a known size, on which the choice
    between a broadcast and a shuffle can rest.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result is valid until the ``with`` block exits."""
        path = self.path()
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, partitionBy=partition_by or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it remains readable after the ``with`` block exits."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return checkpoint(df)
