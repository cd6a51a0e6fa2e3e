"""Read access to the eight warehouse tables, backed by a release, Parquet extracts or DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import tables
from lendlake.errors import InputError
from lendlake.functions import isin_integers
from lendlake.functions.payments import is_success
from lendlake.operators.constraints import with_computed_columns
from lendlake.operators.joins import join_static_dimension
from lendlake.sources.extracts import read_extract
from lendlake.sources.releases import Release
from lendlake.tables import Table


def _table_property(table: Table) -> property:
    return property(
        lambda warehouse: warehouse.table(table), doc=f"The rows of {table.name}."
    )


class Warehouse:
    """The warehouse tables as DataFrames. Each is loaded lazily, with its computed columns added."""

    calendar = _table_property(tables.CALENDAR)
    customers = _table_property(tables.CUSTOMERS)
    products = _table_property(tables.PRODUCTS)
    merchants = _table_property(tables.MERCHANTS)
    channels = _table_property(tables.CHANNELS)
    loan_states = _table_property(tables.LOAN_STATES)
    transactions = _table_property(tables.TRANSACTIONS)
    loans = _table_property(tables.LOANS)

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def of_frames(dataframes: Mapping[str, DataFrame]) -> "Warehouse":
        """Create a warehouse from DataFrames keyed by table name."""

        def read_table(table: Table) -> DataFrame:
            if table.name not in dataframes:
                raise InputError(f"No DataFrame was given for table {table.name}.")
            return dataframes[table.name]

        return Warehouse(read_table)

    @staticmethod
    def of_release(release: Release) -> "Warehouse":
        """Create a warehouse pinned to one release, unaffected by later releases."""
        return Warehouse(lambda table: release.read(table.path))

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = with_computed_columns(self._read(table), table)
        return self._opened[table.name]

    def on_days(self, fact_table: Table, date_keys: Sequence[int]) -> DataFrame:
        """Filter a fact table to a few date keys, pushed down as literals to prune partitions or Parquet row groups."""
        return self.table(fact_table).filter(isin_integers("date_sk", date_keys))

    @property
    def current_customers(self) -> DataFrame:
        return self.customers.filter("is_current")

    @property
    def successful_transactions(self) -> DataFrame:
        return self.transactions.filter(is_success())

    def next_key(self, table: Table) -> int:
        """Return the table's maximum key plus one, or 1 if the table is empty."""
        return (self.table(table).agg(F.max(table.key)).first()[0] or 0) + 1

    def calendar_span(self) -> tuple[date, date]:
        """Return the first and last dates of the calendar, which is small enough to aggregate in a single task."""
        first_day, last_day = (
            self.calendar.coalesce(1).agg(F.min("cal_date"), F.max("cal_date")).first()
        )
        if first_day is None:
            raise InputError("The calendar is empty.")
        return first_day, last_day

    def dated(
        self, facts_df: DataFrame, *columns: Column | str, on: str = "date_sk"
    ) -> DataFrame:
        """Join facts to the calendar to add the given columns, dropping rows whose date is not in the calendar."""
        return join_static_dimension(
            facts_df, self.calendar.withColumnRenamed("date_sk", on), on, *columns
        )


Source = str | Warehouse


def open_warehouse(
    spark: SparkSession, source: Source, verify: bool = False
) -> Warehouse:
    """Open a stored warehouse at its latest release, or a folder of Parquet extracts.

    A :class:`Warehouse` instance is returned unchanged, so every report accepts one in place of a location.

    :param verify: fail if an extract's files are missing a declared column.
    """
    if isinstance(source, Warehouse):
        return source
    release = Release(spark, source)
    if release.number:
        return Warehouse.of_release(release)
    return Warehouse(lambda table: read_extract(spark, source, table, verify))
