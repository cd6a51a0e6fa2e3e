"""Data quality checks that a load must pass before it is published."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, expr

from lendlake.errors import LoadRejectedError
from lendlake.operators.constraints import (
    TableReader,
    ConstraintRule,
    count_violations,
    build_constraint_rules,
)
from lendlake.tables import Table


def _raise_on_violations(counts: Iterable[tuple[str, str, str, int]]) -> None:
    violations = [
        f"{table}.{column} breaks {rule} in {row_count} rows"
        for table, column, rule, row_count in counts
        if row_count
    ]
    if violations:
        raise LoadRejectedError(
            "Nothing was published: " + "; ".join(sorted(violations))
        )


def require_integrity(rules: Sequence[ConstraintRule], read_table: TableReader) -> None:
    """Raise ``LoadRejectedError`` if the tables violate any of the rules."""
    _raise_on_violations(count_violations(rules, read_table).collect())


@contextmanager
def requiring_values(
    table: Table, rows: DataFrame, where: Column
) -> Iterator[DataFrame]:
    """Yield ``rows`` for the caller to write, then raise if any row matching ``where`` has a null in a required column.

    Nulls are counted by an ``Observation`` during the write, so the check needs no extra scan.
    """
    rules = [rule for rule in build_constraint_rules(table) if rule.name == "not_null"]
    observation = Observation()
    yield rows.observe(
        observation,
        *(count_if(where & expr(rule.condition)).alias(rule.column) for rule in rules),
    )
    null_counts = observation.get
    _raise_on_violations(
        (table.name, rule.column, rule.name, null_counts[rule.column]) for rule in rules
    )
