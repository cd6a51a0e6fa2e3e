"""String formatting for names, identifiers and localized numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    format_number,
    format_string,
    lit,
    translate,
)

from lendlake.functions import ColumnOrName


def full_name() -> Column:
    """Concatenate the first and last name with a space, treating nulls as empty strings."""
    return concat_ws("", "first_name", lit(" "), "last_name").alias("full_name")


def format_business_id(prefix: str, number: ColumnOrName, min_digits: int) -> Column:
    """Return the prefix followed by the number, zero-padded to ``min_digits`` and never truncated."""
    return format_string(f"%s%0{min_digits}d", lit(prefix), number)


def format_spanish_number(value: ColumnOrName, places: int = 2) -> Column:
    """Format a number like ``1.234,13``. Ties round away from zero; ``format_number`` alone rounds half to even."""
    return translate(format_number(F.round(value, places), places), ",.", ".,")
