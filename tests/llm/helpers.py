"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlake.runtime import create_small_df
from tests.comparison import assert_same_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!! ???",
    "\x00",
    "İK ß ﬁ 😀 e\u0301 \ufeff\u00a0\u2028",
    "漢字かな交じり文",
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = """
words keywords detections score secrets row row_key masked set_id token hub n_shingles component_id item seed place
block trains symbol count rank size draw stratum fraction first ids length start piece nearest lang_pred host x
planes cluster distance conversation chunk symbols serial position edit lines dropped n_lines line_hash document batch
""".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_colliding_columns(
        create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(num_partitions)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_columns_match_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` matches ``sql`` on the tables in ``tables_dir``, comparing only the query's columns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows
    assert_same_table(df.select(expected.column_names).toArrow(), expected)
