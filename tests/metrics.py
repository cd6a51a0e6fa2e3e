"""Helpers for collecting file scan metrics from Spark's executed plans."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from lendlake.tables import Table


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def _iter_file_scans(node: JavaObject) -> Iterator[JavaObject]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(node.plan())
    for i in range(node.children().size()):
        yield from _iter_file_scans(node.children().apply(i))


def collect_scan_metrics(df: DataFrame, table: Table) -> ScanMetrics:
    """Run a query and return the number of files and rows it read from ``table`` after Parquet data skipping."""
    df.collect()
    scans = _iter_file_scans(df._jdf.queryExecution().executedPlan())
    table_metrics = [
        scan.metrics()
        for scan in scans
        if f"/{table.path}" in scan.relation().location().rootPaths().toString()
    ]
    return ScanMetrics(
        *(
            sum(metrics.apply(name).value() for metrics in table_metrics)
            for name in ("numFiles", "numOutputRows")
        )
    )
