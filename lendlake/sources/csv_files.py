"""Lossless CSV I/O that preserves whitespace, quotes, line breaks, and the difference between empty strings and nulls.

A null is written as an empty field, and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "damaged_line"

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    # A quote is escaped by doubling it, and no other character is special.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a directory that must not already exist."""
    df.write.options(**_CSV_OPTIONS).csv(path, nullValue="", emptyValue='""')


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_damaged: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header does not match it.

    :param keep_damaged: return the raw text of malformed records in ``damaged_line`` instead of failing.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=f"{schema}, {CORRUPT_RECORD_COLUMN} string" if keep_damaged else schema,
        multiLine=True,
        enforceSchema=False,
        # Spark reads a quoted empty string as null unless null has its own marker, so use one that matches no data.
        nullValue=uuid.uuid4().hex,
        mode="PERMISSIVE" if keep_damaged else "FAILFAST",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
