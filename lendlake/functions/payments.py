"""Payment status and commission rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull

from lendlake.functions import ColumnOrName, column

SUCCESS = "success"
FAILED = "failed"
STATUSES = (SUCCESS, FAILED, "reversed")


def is_success(status: ColumnOrName = "status") -> Column:
    return column(status) == SUCCESS


def commission(status: ColumnOrName, amount: ColumnOrName, mdr: ColumnOrName) -> Column:
    """Return the merchant discount fee, rounded to four decimal places, or zero unless the payment succeeded."""
    return when(
        is_success(status), F.round(column(amount) * zeroifnull(mdr), 4)
    ).otherwise(0)


def failure_reason(status: ColumnOrName, reason: ColumnOrName) -> Column:
    """Return the reported failure reason, or null for a successful payment."""
    return when(~is_success(status), column(reason))
