"""Compute days past due (DPD) as an associative scan, so that no single task needs all steps of a loan.

A *segment* (contract_no, step_no, drift, floor) summarizes the steps after the previous segment, up to and including
its own ``step_no``. It maps the incoming DPD to ``max(dpd + drift, floor)``. A single step is a segment with its DPD
change as the drift and a floor of 0, and two consecutive segments compose into one. Any block of steps can therefore be
compacted independently of earlier blocks, and compacted blocks can be compacted again.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, lit, max_by, shiftright

from lendlake.functions.credit import WRITE_OFF_DPD


def _compose_segment_prefixes(
    segments: DataFrame, step_window: WindowSpec
) -> DataFrame:
    """Compose each segment with its predecessors, up to the first that forces a write-off for any incoming DPD."""
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_maxima = {
        f"_top_{name}": greatest(F.max(name).over(preceding_window), lit(0))
        for name in ("drift", "floor")
    }
    return (
        segments.withColumn("drift", F.sum("drift").over(cumulative_window))
        .withColumn(
            "floor",
            col("drift") + F.max(col("floor") - col("drift")).over(cumulative_window),
        )
        .withColumns(previous_maxima)
        .filter(greatest(*previous_maxima) <= WRITE_OFF_DPD)
    )


def compact_segments(segments: DataFrame, block_bits: int) -> DataFrame:
    """Compact each block of ``2 ** block_bits`` steps into at most a few hundred equivalent segments.

    Only a step that raises the running maximum of drift or floor can be a peak or a write-off, so only those steps and
    the last step of the block are kept.
    """
    step_window = Window.partitionBy("contract_no", "_block").orderBy("step_no")
    is_new_max = (col("drift") > col("_top_drift")) | (col("floor") > col("_top_floor"))
    incremental_drift = col("drift") - lag("drift", default=0).over(step_window)
    return (
        _compose_segment_prefixes(
            segments.withColumn("_block", shiftright("step_no", block_bits)),
            step_window,
        )
        .withColumn("_matters", is_new_max | lead("step_no").over(step_window).isNull())
        .filter("_matters")
        .select("contract_no", "step_no", incremental_drift.alias("drift"), "floor")
    )


def standing(segments: DataFrame) -> DataFrame:
    """Return each loan's ``last_step``, ``dpd``, ``peak_dpd`` and ``is_written_off``, starting from 0 DPD.

    Steps after a write-off are ignored.
    """
    dpd = greatest("drift", "floor").cast("int")
    prefixes = _compose_segment_prefixes(
        segments, Window.partitionBy("contract_no").orderBy("step_no")
    )
    return prefixes.groupBy("contract_no").agg(
        F.max("step_no").alias("last_step"),
        max_by(dpd, "step_no").alias("dpd"),
        F.max(dpd).alias("peak_dpd"),
        (F.max(dpd) > WRITE_OFF_DPD).alias("is_written_off"),
    )
