"""Transactional warehouse writes, staged in a draft and published as a single release."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, nvl2, struct, when

from lendlake import tables
from lendlake.errors import InputError, LoadRejectedError
from lendlake.loads.validation import requiring_values
from lendlake.operators.constraints import with_computed_columns
from lendlake.operators.joins import broadcast_if_small, filter_new_rows
from lendlake.runtime import new_scratch_path
from lendlake.sources.extracts import extract_path
from lendlake.sources.layout import Layout, get_table_layout
from lendlake.sources.releases import Draft, Release, StoredTable, schema_to_ddl
from lendlake.sources.warehouse import Warehouse
from lendlake.tables import Table


def summary_table_name(fact: Table, subject: str) -> str:
    """Return the name of a summary table for a fact table.

    A summary is dropped when fact rows are inserted or deleted without updating it.
    """
    return f"summary/{fact.name}/{subject}"


def exclude_fact_rows(df: DataFrame, fact: Table, removed_rows: DataFrame) -> DataFrame:
    """Return the fact rows whose key is not in ``removed_rows``."""
    return df.join(
        broadcast_if_small(removed_rows.select(fact.key)), fact.key, "left_anti"
    )


def apply_fact_updates(df: DataFrame, fact: Table, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to the fact rows. Each update holds a key, its ``date_sk`` and the new column values."""
    update_columns = [
        name for name in updates.columns if name not in (fact.key, "date_sk")
    ]
    updates_by_key = broadcast_if_small(
        updates.select(fact.key, struct(*update_columns).alias("_new"))
    )
    assignments = {
        name: nvl2("_new", col("_new")[name], name) for name in update_columns
    }
    return (
        df.join(updates_by_key, fact.key, "left").withColumns(assignments).drop("_new")
    )


def get_default_member(df: DataFrame, table: Table) -> Row:
    """Return the dimension row with the lowest key, which is the fallback for unknown members."""
    member = df.orderBy(table.key).first()
    if member is None:
        raise InputError(f"Table {table.name} is empty; fill it before loading facts.")
    return member


class LoadContext(Warehouse):
    """A running job's read-write view of the warehouse.

    Appends write only the new rows, and updates and deletes rewrite only the affected partitions. Auxiliary tables are
    part of the same release: ``staging/`` and ``quarantine/`` hold accepted and rejected input, and ``audit/`` records
    the changes made by jobs.
    """

    def __init__(
        self, draft: Draft, validation_filters: Mapping[Table, Column] | None = None
    ):
        super().__init__(lambda table: draft.read(table.path))
        self.spark = draft.spark
        self.draft = draft
        self._checked = dict(validation_filters or {})

    def step(self, name: str, action: Callable[..., object], *args: object) -> None:
        """Call ``action(load, *args)``, unless a previous attempt of the same run completed this step."""
        self.draft.step(
            name, lambda branch: action(LoadContext(branch, self._checked), *args)
        )
        self._opened = {}

    def require_values(self, table: Table, where: Column | None = None) -> None:
        """Enforce NOT NULL constraints on later writes to the table, optionally only for rows matching ``where``."""
        self._checked[table] = lit(True) if where is None else where

    def require_no_facts(self, dimension: Table) -> None:
        """Raise if a non-empty fact table references the dimension, since a rebuild would reassign its keys."""
        for fact in tables.FACTS:
            references_dimension = any(
                field.parent is dimension for field in fact.foreign_keys
            )
            if (
                references_dimension
                and fact.path in self.draft.tables
                and not self.table(fact).isEmpty()
            ):
                raise LoadRejectedError(
                    f"Rebuilding {dimension.name} would change keys that {fact.name} points at."
                )

    def _write(
        self, table: Table, df: DataFrame, layout: Layout, is_distributed: bool = False
    ) -> StoredTable:
        df = with_computed_columns(df, table)
        validation_filter = self._checked.get(table)
        df = df if is_distributed else layout.distributed(df)
        with (
            nullcontext(df)
            if validation_filter is None
            else requiring_values(table, df, validation_filter)
        ) as output_df:
            return self.draft.write(
                table.path,
                layout.sorted(output_df),
                layout.partition_by,
                **layout.write_options,
            )

    def _like_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Merge the schema of ``df`` with that of the stored table, adding missing columns and widening decimals."""
        if name not in self.draft.tables:
            return df
        return self.draft.scan(
            self.draft.stored(name)._replace(folders=[])
        ).unionByName(df, allowMissingColumns=True)

    def drop_summaries(self, table: Table) -> None:
        for name in list(self.draft.tables):
            if name.startswith(summary_table_name(table, "")):
                del self.draft.tables[name]

    def replace(
        self,
        table: Table,
        df: DataFrame,
        layout: Layout | None = None,
        is_distributed: bool = False,
    ) -> None:
        """Replace the entire table with ``df``, using the table's default layout unless one is given.

        :param is_distributed: the rows of each partition are already co-located, so the shuffle can be skipped.
        """
        self.draft.tables[table.path] = self._write(
            table, df, layout or get_table_layout(self.spark, table), is_distributed
        )
        self._opened.pop(table.name, None)
        self.drop_summaries(table)

    def partitions_of(self, table: Table, df: DataFrame) -> list[int]:
        """Return the table partitions that the rows of ``df`` belong to. Only the partitioning column is required.

        An unpartitioned table counts as a single partition, so checking whether ``df`` is empty is enough.
        """
        partition_expr = self.draft.stored(table.path).partition_by
        if not partition_expr:
            return [] if df.isEmpty() else [0]
        return [
            value
            for (value,) in df.selectExpr(partition_expr).distinct().collect()
            if value is not None
        ]

    def rows_in(self, table: Table, partitions: Sequence[int]) -> DataFrame:
        return self.draft.read(table.path, partitions)

    def overwrite(
        self, table: Table, partitions: Sequence[int], df: DataFrame
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``df`` and return the written rows. Rows of other partitions are appended."""
        layout = get_table_layout(self.spark, table)._replace(
            partition_by=self.draft.stored(table.path).partition_by
        )
        written = self._write(table, self._like_stored(table.path, df), layout)
        self.draft.attach(table.path, written, instead_of=partitions)
        self._opened.pop(table.name, None)
        return self.draft.scan(written)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return the written rows."""
        self.drop_summaries(table)
        return self.overwrite(table, [], df)

    def delete(self, fact: Table, df: DataFrame) -> None:
        """Delete the fact rows that ``df`` identifies by key and ``date_sk``."""
        if partitions := self.partitions_of(fact, df):
            self.drop_summaries(fact)
            self.overwrite(
                fact,
                partitions,
                exclude_fact_rows(self.rows_in(fact, partitions), fact, df),
            )

    def update(self, fact: Table, updates: DataFrame) -> None:
        """Update fact rows, given their key, their ``date_sk`` and the new column values."""
        if partitions := self.partitions_of(fact, updates):
            self.overwrite(
                fact,
                partitions,
                apply_fact_updates(self.rows_in(fact, partitions), fact, updates),
            )

    def triage(self, subject: str, df: DataFrame, accepted: Column) -> DataFrame:
        """Split a batch into ``staging/<subject>`` and ``quarantine/<subject>``, and return all written rows.

        Both tables are written in a single pass, so every row ends up in exactly one of them.
        """
        labeled_df = df.withColumn(
            "outcome", when(accepted, "staging").otherwise("quarantine")
        )
        schema = schema_to_ddl(df.schema)
        folders = self.draft.write(f"intake/{subject}", labeled_df, "outcome").folders
        for outcome in ("staging", "quarantine"):
            outcome_folders = [
                folder for folder in folders if folder.endswith(f"/outcome={outcome}")
            ]
            self.draft.tables[f"{outcome}/{subject}"] = StoredTable(
                schema, outcome_folders
            )
        return self.draft.scan(StoredTable(schema, folders))

    def quarantine(self, subject: str, df: DataFrame) -> DataFrame:
        """Replace the quarantine table with this run's rejected rows. Earlier ones stay readable in their releases."""
        return self.draft.replace(f"quarantine/{subject}", df)

    def audit(self, subject: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a permanent audit log, and return the written rows."""
        return self.draft.append(
            f"audit/{subject}", self._like_stored(f"audit/{subject}", df)
        )

    def unseen(self, df: DataFrame, key: str, *table_names: str) -> DataFrame:
        """Return the rows whose key is not in any of the named auxiliary tables."""
        for name in table_names:
            if name in self.draft.tables:
                df = filter_new_rows(df, self.draft.read(name), key)
        return df

    def accumulate(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append the distinct rows with new keys to an auxiliary table, and return the full table."""
        self.draft.append(name, self.unseen(df.distinct(), key, name))
        return self.draft.read(name)


def _shallow_clone_tables(draft: Draft, source: str) -> None:
    """Initialize an empty warehouse with the tables of ``source``, referencing their files instead of copying them."""
    source_release = Release(draft.spark, source)
    extracts = {
        table.path: StoredTable(
            table.schema, [extract_path(source_release.location, table)]
        )
        for table in tables.WAREHOUSE_TABLES
    }
    draft.publish(source_release.tables or extracts)


@contextmanager
def loading(
    spark: SparkSession,
    location: str | None,
    dry_run_from: str | None = None,
    run_id: str | None = None,
) -> Iterator[LoadContext]:
    """Yield a load context for the warehouse at ``location``, and publish only if the block exits without an error.

    Without a location, changes go to a scratch warehouse initialized with the tables of ``dry_run_from``.
    """
    draft = Draft(spark, location or new_scratch_path(spark, "dry-run"), run_id)
    if dry_run_from and not location:
        _shallow_clone_tables(draft, dry_run_from)
    yield LoadContext(draft)
    draft.publish()
