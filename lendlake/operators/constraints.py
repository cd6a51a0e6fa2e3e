"""Apply a table's declared types and defaults to DataFrames and validate its constraints."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lendlake.operators.counting import count_keys
from lendlake.runtime import create_small_df
from lendlake.tables import Field, Table

TableReader = Callable[[Table], DataFrame]


def with_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    computed_columns = {
        field.name: expr(field.formula) for field in table.fields if field.formula
    }
    return df.withColumns(computed_columns) if computed_columns else df


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns in their declared order and types, followed by ``extra_columns``.

    Missing columns are filled with their default, or null, and computed columns are added.
    """
    input_columns = set(df.columns)

    def build_cast_sql(field: Field) -> str:
        value = field.name if field.name in input_columns else field.default or "null"
        return f"cast({value} as {field.type}) as {field.name}"

    return with_computed_columns(
        df.selectExpr(*map(build_cast_sql, table.delivered), *extra_columns), table
    )


def too_long(field: Field) -> str:
    """Return a SQL predicate matching strings with more code points than the field's declared length.

    The byte length is checked first because it does not require scanning the string.
    """
    return f"(octet_length({field.name}) > {field.length} and length({field.name}) > {field.length})"


class ConstraintRule(NamedTuple):
    """A constraint on one column. ``condition`` is a SQL predicate matching violations, or None for key constraints."""

    table: Table
    column: str
    name: str
    condition: str | None = None


def build_constraint_rules(*tables: Table) -> list[ConstraintRule]:
    rules = []
    for table in tables:
        required_columns = [
            field.name for field in table.delivered if not field.nullable
        ]
        rules.append(ConstraintRule(table, table.key, "primary_key"))
        rules += [
            ConstraintRule(table, field.name, "foreign_key")
            for field in table.foreign_keys
        ]
        rules += [
            ConstraintRule(table, name, "not_null", f"{name} is null")
            for name in required_columns
        ]
        rules += [
            ConstraintRule(table, field.name, "max_length", too_long(field))
            for field in table.fields
            if field.length
        ]
    return rules


def _group_rules_by_table(
    rules: Mapping[int, ConstraintRule],
) -> dict[Table, dict[int, ConstraintRule]]:
    rules_by_table = defaultdict(dict)
    for rule_no, rule in rules.items():
        rules_by_table[rule.table][rule_no] = rule
    return rules_by_table


def _count_invalid_values(
    rules: Mapping[int, ConstraintRule], read: TableReader
) -> DataFrame:
    """Count invalid values in one scan per table. Only rows that fail some rule are then evaluated per rule."""
    violation_dfs = []
    for table, table_rules in _group_rules_by_table(rules).items():
        failed_rules_sql = ", ".join(
            f"if({rule.condition}, {rule_no}, null)"
            for rule_no, rule in table_rules.items()
        )
        invalid_df = read(table).filter(
            " or ".join(rule.condition for rule in table_rules.values())
        )
        violation_dfs.append(
            invalid_df.selectExpr(f"array({failed_rules_sql}) as broken")
        )
    return (
        reduce(DataFrame.union, violation_dfs)
        .selectExpr("explode(broken) as rule_no", "1L as violations")
        .dropna()
    )


def _count_duplicate_keys(
    rules: Mapping[int, ConstraintRule], read: TableReader
) -> DataFrame:
    key_dfs = {
        str(rule_no): read(rule.table).select(rule.column)
        for rule_no, rule in rules.items()
    }
    return count_keys(key_dfs, "rule_no").selectExpr(
        "int(rule_no) as rule_no", "row_count - distinct_keys as violations"
    )


def _count_orphan_rows(
    rules: Mapping[int, ConstraintRule], read: TableReader
) -> DataFrame:
    """Count rows with no matching parent key. Pre-aggregating by foreign key keeps hot keys from skewing the join."""
    parents, child_dfs = {}, []
    for rule_no, rule in rules.items():
        parent_no = parents.setdefault(
            rule.table.field(rule.column).parent, len(parents)
        )
        columns = (
            f"{rule_no} as rule_no",
            f"{parent_no} as parent_no",
            f"{rule.column} as key",
        )
        child_dfs.append(read(rule.table).selectExpr(*columns))
    parent_dfs = (
        read(parent).selectExpr(f"{i} as parent_no", f"{parent.key} as key")
        for parent, i in parents.items()
    )
    return (
        reduce(DataFrame.union, child_dfs)
        .dropna()
        .groupBy("rule_no", "parent_no", "key")
        .agg(count("*").alias("violations"))
        .join(reduce(DataFrame.union, parent_dfs), ["parent_no", "key"], "left_anti")
        .select("rule_no", "violations")
    )


_VIOLATION_COUNTERS = {
    "primary_key": _count_duplicate_keys,
    "foreign_key": _count_orphan_rows,
    "not_null": _count_invalid_values,
    "max_length": _count_invalid_values,
}


def count_violations(rules: Sequence[ConstraintRule], read: TableReader) -> DataFrame:
    """Return one row per rule with the number of rows that violate it."""
    rules_by_counter = defaultdict(dict)
    for rule_no, rule in enumerate(rules):
        rules_by_counter[_VIOLATION_COUNTERS[rule.name]][rule_no] = rule
    violations_df = reduce(
        DataFrame.union,
        (counter(subset, read) for counter, subset in rules_by_counter.items()),
    )
    rules_df = create_small_df(
        violations_df.sparkSession,
        [
            (rule_no, rule.table.name, rule.column, rule.name)
            for rule_no, rule in enumerate(rules)
        ],
        "rule_no int, table_name string, column_name string, rule_name string",
    )
    counts_df = violations_df.groupBy("rule_no").agg(
        F.sum("violations").alias("violations")
    )
    return (
        rules_df.join(counts_df, "rule_no", "left")
        .drop("rule_no")
        .fillna({"violations": 0})
    )
