"""Business rules and formulas as column expressions. All use built-in Spark functions, so they run in the JVM."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, expr, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matches(cases: dict[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    empty_array = array().cast("array<string>")
    return concat(
        *(
            when(condition, array(lit(label))).otherwise(empty_array)
            for label, condition in cases.items()
        )
    )


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over integers. Parsing a single SQL string keeps this fast for thousands of values."""
    return expr(
        f"{column} in ({', '.join(f'{value:d}' for value in values) or 'null'})"
    )
