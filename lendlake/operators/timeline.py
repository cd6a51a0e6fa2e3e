"""Point-in-time lookup of the customer version that was valid on a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from lendlake.operators.joins import skew_aware_join
from lendlake.runtime import checkpoint

_PERIOD_DAYS = 64
_OPEN_END_DAY = 2**32


def _build_version_spans(customers_df: DataFrame) -> DataFrame:
    """Convert versions to half-open ``[_start, _stop)`` spans of epoch days and flag the spans that overlap.

    Identical spans are deduplicated first, so a customer's window size is bounded by distinct dates, not by row count.
    """
    start = unix_date("valid_from").cast("bigint")
    stop = coalesce(unix_date("valid_to").cast("bigint") + 1, lit(_OPEN_END_DAY))
    window = Window.partitionBy("customer_id").orderBy("_start", "_stop")
    max_prev_stop = F.max("_stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (col("_start") < max_prev_stop) | (
        col("_stop") > lead("_start").over(window)
    )
    return (
        customers_df.filter(start < stop)
        .groupBy("customer_id", start.alias("_start"), stop.alias("_stop"))
        .agg(F.max("customer_sk").alias("_version"))
        .withColumn("_overlaps", overlaps.eqNullSafe(True))
    )


def _split_into_periods(
    spans_df: DataFrame, active_date_range: tuple[date, date]
) -> DataFrame:
    """Split spans at period boundaries. Days outside ``active_date_range`` fall into the first or last period."""
    min_period, max_period = (
        floor(unix_date(lit(day)) / _PERIOD_DAYS) for day in active_date_range
    )

    def get_period(epoch_day: Column) -> Column:
        return least(greatest(floor(epoch_day / _PERIOD_DAYS), min_period), max_period)

    start = col("_start")
    stop = col("_stop")
    period = col("_period")
    start_period = get_period(start)
    end_period = get_period(stop - 1)
    return (
        spans_df.withColumn("_period", explode(sequence(start_period, end_period)))
        .repartition("customer_id", "_period")
        .groupBy(
            "customer_id",
            "_period",
            when(period > start_period, period * _PERIOD_DAYS)
            .otherwise(start)
            .alias("_start"),
            when(period < end_period, (period + 1) * _PERIOD_DAYS)
            .otherwise(stop)
            .alias("_stop"),
        )
        .agg(F.max("_version").alias("_version"))
    )


def _resolve_overlaps(spans_df: DataFrame) -> DataFrame:
    """Split overlapping spans into disjoint segments and keep the highest version key for each.

    The applicable version can change only at a span boundary, so it is resolved once between consecutive boundaries.
    """
    group_keys = ["customer_id", "_period"]
    segments_df = (
        spans_df.select(*group_keys, explode(array("_start", "_stop")).alias("_from"))
        .withColumn(
            "_until",
            lead("_from").over(Window.partitionBy(*group_keys).orderBy("_from")),
        )
        .filter(col("_from") < col("_until"))
    )
    return (
        segments_df.join(spans_df, group_keys)
        .filter((col("_start") <= col("_from")) & (col("_until") <= col("_stop")))
        .groupBy(
            *group_keys, col("_from").alias("_start"), col("_until").alias("_stop")
        )
        .agg(F.max("_version").alias("_version"))
    )


def _histories(spans_df: DataFrame) -> DataFrame:
    """Collect each customer's disjoint spans into chronological arrays, whose size is bounded by the distinct dates."""
    sorted_spans = sort_array(collect_list(struct("_start", "_stop", "_version")))
    return spans_df.groupBy("customer_id").agg(
        *(sorted_spans[name].alias(name) for name in ("_start", "_stop", "_version"))
    )


class Timeline:
    """Non-overlapping customer history for point-in-time lookups. Overlaps resolve to the highest surrogate key.

    Only overlapping versions are compared with each other, and only within 64-day periods, which bounds the work and
    distributes it across tasks. Each event then joins to a single row holding its customer's history and finds its date
    by binary search, so the lookup cost is roughly independent of the number of versions.

    :param active_date_range: the range in which most versions start and end. It affects performance, never the result.
    """

    def __init__(self, customers_df: DataFrame, active_date_range: tuple[date, date]):
        spans_df = checkpoint(_build_version_spans(customers_df))
        resolved_df = _resolve_overlaps(
            _split_into_periods(spans_df.filter("_overlaps"), active_date_range)
        )
        disjoint_df = (
            spans_df.filter(~col("_overlaps"))
            .drop("_overlaps")
            .unionByName(resolved_df.drop("_period"))
        )
        self._histories = checkpoint(_histories(disjoint_df))
        self._halvings = (
            self._histories.agg(F.max(size("_start"))).first()[0] or 1
        ).bit_length()

    def resolve(
        self,
        events_df: DataFrame,
        date_col: str,
        output_col: str,
        *,
        spread_by: str,
        skew_of: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_col`` with the surrogate key of the customer version valid on ``date_col``, or null if none."""
        # Each binary search step is a separate column, which keeps the search in codegen and avoids copying the arrays.
        search_exprs = [f"unix_date({date_col}) as _day", f"0 as _at{self._halvings}"]
        for bit in reversed(range(self._halvings)):
            probe_index = f"_at{bit + 1} + {2**bit}"
            search_exprs.append(
                f"if(get(_start, {probe_index}) <= _day, {probe_index}, _at{bit + 1}) as _at{bit}"
            )
        version_key = expr(
            "if(_start[_at0] <= _day and _day < _stop[_at0], _version[_at0], null)"
        )
        joined_df = skew_aware_join(
            events_df,
            self._histories,
            "customer_id",
            spread_by=spread_by,
            skew_of=skew_of,
        )
        return joined_df.selectExpr("*", *search_exprs).select(
            *events_df.columns, version_key.alias(output_col)
        )
