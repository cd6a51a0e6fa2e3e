"""Keyed state for views in which a late event can split, merge or retract adjacent rows."""

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    get,
    inline,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Pickle this module by value, so executors need pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_ROWS = 500_000


def deduplicate_within_tasks(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate before the shuffle, keeping the last row per key by ``order_by`` within each task's buffer.

    Spark combines rows map-side for aggregations, but shuffles every row of a hot key to other stateful operators.
    """

    def get_latest_rows(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(order_by)
        indexed_table = table.append_column("_row", pa.array(np.arange(len(table))))
        return table.take(
            indexed_table.group_by(key_columns).aggregate([("_row", "max")])["_row_max"]
        ).to_batches()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
                yield from get_latest_rows(buffer)
                buffer = []
        if buffer:
            yield from get_latest_rows(buffer)

    return df.mapInArrow(deduplicate_batches, df.schema)


class RecordStateSpec(NamedTuple):
    """Specification for per-key state that is a list of records, stored as one array per field.

    :param absorb: merges new events, whose fields are integers or strings, into the records and returns the result.
    :param rows: computes the key's rows in the view from its records.
    """

    state_schema: str
    absorb: Callable[[list[tuple], Iterable[tuple]], list[tuple]]
    row_schema: str
    rows: Callable[[list[tuple]], set[tuple]]


class DayStateSpec(NamedTuple):
    """Specification for per-key state that is a set of days. The set only grows, so a native aggregation can hold it.

    :param changes: takes the sorted days and the micro-batch's first and last day, and returns the array of rows that
        the batch may have added or, if flagged ``is_withdrawn``, retracted.
    """

    changes: Callable[[Column, Column, Column], Column]


def build_changelog(
    events_df: DataFrame, state_spec: RecordStateSpec | DayStateSpec
) -> DataFrame:
    """Return the rows that each micro-batch adds to the view or, if flagged ``is_withdrawn``, retracts from it.

    The first column of ``events_df`` is the key. Unchanged rows are not emitted, however long the key's history. The
    exception is :class:`DayStateSpec`, which may re-emit rows, or retract rows never added, near the batch's days.
    """
    return (
        _aggregate_day_state(events_df, state_spec)
        if isinstance(state_spec, DayStateSpec)
        else _apply_record_state(events_df, state_spec)
    )


def _aggregate_day_state(events_df: DataFrame, state_spec: DayStateSpec) -> DataFrame:
    """Build the changelog from each key's distinct days and the first and last day in its latest micro-batch."""
    # In a streaming query this is the batch start time, which Spark checkpoints and reuses when replaying the batch.
    batch_timestamp = current_timestamp()
    key_col, day_col = events_df.columns
    timestamped_df = events_df.withColumn("batch", batch_timestamp)
    state_df = timestamped_df.groupBy(key_col).agg(
        sort_array(collect_set(day_col)).alias("days"),
        F.max(struct("batch", (-col(day_col)).alias("negated"))).alias("first"),
        F.max(struct("batch", col(day_col).alias("day"))).alias("last"),
    )
    # If the system clock moved backwards, an earlier batch appears to be the latest, so treat every day as possibly new.
    is_latest_batch = col("last.batch") == batch_timestamp
    first_day = when(is_latest_batch, -col("first.negated")).otherwise(
        array_min("days")
    )
    last_day = when(is_latest_batch, col("last.day")).otherwise(array_max("days"))
    affected_df = state_df.select(
        key_col, "days", first_day.alias("first"), last_day.alias("last")
    )
    return affected_df.select(
        key_col, inline(state_spec.changes(col("days"), col("first"), col("last")))
    )


def _apply_record_state(events_df: DataFrame, state_spec: RecordStateSpec) -> DataFrame:
    """Build the changelog with ``applyInPandasWithState`` by diffing each key's rows before and after the batch.

    Spark builds and concatenates pandas DataFrames for each key, and the per-column overhead far exceeds the work on
    the records. Each event is therefore passed as one JSON string, and the output uses object dtype to skip inference.
    """

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        records = previous_records = list(zip(*state.get)) if state.exists else []
        for pdf in pdfs:
            records = state_spec.absorb(
                records,
                (tuple(json.loads(event).values()) for _, event in pdf.to_numpy()),
            )
        if records != previous_records:
            state.update(tuple(map(list, zip(*records))))
        old_rows = state_spec.rows(previous_records)
        new_rows = state_spec.rows(records)
        if old_rows != new_rows:
            changes = np.array(
                [(*key, *row, row in old_rows) for row in old_rows ^ new_rows],
                dtype=object,
            )
            yield pd.DataFrame(changes, columns=output_columns, dtype=object)

    key_col, key_type = events_df.dtypes[0]
    output_schema = StructType.fromDDL(
        f"{key_col} {key_type}, {state_spec.row_schema}, is_withdrawn boolean"
    )
    event_json = to_json(struct(*events_df.columns[1:]), {"ignoreNullFields": "false"})
    grouped = events_df.select(key_col, event_json.alias("event")).groupBy(key_col)
    output_columns = pd.Index(output_schema.names)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        state_spec.state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def build_versions_state_spec() -> RecordStateSpec:
    """Build a spec that takes (day, sequence, value) events and emits the days on which the value changes.

    The event with the highest sequence wins for each day. It stays in state even if the value is unchanged, because a
    late event may be inserted just before it.
    """

    def merge_events(records: list[tuple], events: Iterable[tuple]) -> list[tuple]:
        return list(
            {record[0]: record for record in sorted([*records, *events])}.values()
        )

    def get_versions(records: list[tuple]) -> set[tuple]:
        return {
            (day, value)
            for (*_, previous_value), (day, _, value) in pairwise([(None,), *records])
            if value != previous_value
        }

    state_schema = "days array<int>, sequences array<long>, values array<string>"
    return RecordStateSpec(
        state_schema, merge_events, "first_day int, value string", get_versions
    )


def build_gaps_state_spec(min_gap_days: int) -> DayStateSpec:
    """Build a spec that emits gaps of at least ``min_gap_days``. A key's state is bounded by its distinct days."""

    def get_gap_changes(days: Column, first_day: Column, last_day: Column) -> Column:
        # A gap closed by this batch cannot start earlier than the last known day before the batch's first day.
        earliest_gap_start = coalesce(
            get(days, array_position(days, first_day).cast("int") - 2), first_day
        )

        def build_gap(day: Column, index: Column) -> Column:
            previous_day = get(days, index - 1)
            is_below_min_gap = day - previous_day < min_gap_days
            return struct(
                previous_day.alias("day_before"),
                day.alias("day_after"),
                is_below_min_gap.alias("is_withdrawn"),
            )

        def overlaps_batch(gap: Column) -> Column:
            return (gap["day_before"] <= last_day) & (gap["day_after"] >= first_day)

        candidate_gaps = F.filter(transform(days, build_gap), overlaps_batch)
        return F.filter(
            candidate_gaps,
            lambda gap: gap["day_after"] - earliest_gap_start >= min_gap_days,
        )

    return DayStateSpec(get_gap_changes)
