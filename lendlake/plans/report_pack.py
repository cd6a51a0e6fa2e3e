"""Run multiple reports as a single resumable job."""

import inspect
import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.errors import ConfigurationError
from lendlake.functions.dates import REPORTING_DATE
from lendlake.operators.counting import count_rows
from lendlake.reports import REPORTS, STANDARD_REPORTS
from lendlake.runtime import map_concurrently, create_small_df
from lendlake.sources.files import Folder
from lendlake.sources.releases import Release
from lendlake.sources.warehouse import Warehouse, open_warehouse

_ORIGIN_FILE = "_origin.json"
_SUCCESS_MARKER = "_finished"


def _open_pinned_warehouse(
    spark: SparkSession, source: str, output: str, as_of: date
) -> Warehouse:
    """Open the warehouse at the release the report pack started with, so a resumed run does not mix releases."""
    latest_release = Release(spark, source)
    output_folder = Folder(spark, output)
    subject = f"{latest_release.location} as of {as_of}"
    if not output_folder.has(_ORIGIN_FILE):
        output_folder.create_text(
            _ORIGIN_FILE,
            json.dumps({"subject": subject, "release": latest_release.number}),
        )
    origin = json.loads(output_folder.read_text(_ORIGIN_FILE))
    if origin["subject"] != subject:
        raise ConfigurationError(
            f"{output} holds reports on {origin['subject']}; choose another folder."
        )
    if origin["release"]:
        return Warehouse.of_release(Release(spark, source, origin["release"]))
    return open_warehouse(spark, source, verify=True)


def run_report_pack(
    spark: SparkSession,
    source: str,
    output: str,
    names: Iterable[str] = tuple(STANDARD_REPORTS),
    as_of: date = REPORTING_DATE,
    max_concurrency: int = 4,
) -> list[str]:
    """Write each named report as plain Parquet to ``<output>/<name>`` and return the names written by this run.

    Each report is staged in a hidden folder and renamed once complete, with a ``_finished`` marker file recording
    success. A rerun skips finished reports and rewrites partially written ones.
    """
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in REPORTS]:
        raise ConfigurationError(f"There is no report named {', '.join(unknown)}.")
    output_folder = Folder(spark, output)
    finished = list_finished_reports(spark, output)
    pending = [name for name in names if name not in finished]
    if conflicts := list(filter(output_folder.has, pending)):
        raise ConfigurationError(
            f"{output} holds other files under {', '.join(conflicts)}; choose another folder."
        )
    warehouse = _open_pinned_warehouse(spark, source, output, as_of)

    def write_report(name: str) -> None:
        report = REPORTS[name]
        options = (
            {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
        )
        with output_folder.creating(name) as path:
            report(spark, warehouse, **options).write.parquet(path)
            Folder(spark, path).create_text(_SUCCESS_MARKER, f"as of {as_of}")

    map_concurrently(spark, write_report, pending, max_concurrency)
    return pending


def list_finished_reports(spark: SparkSession, output: str) -> list[str]:
    output_folder = Folder(spark, output)
    return [
        name
        for name in output_folder.subfolders()
        if name in REPORTS and output_folder.has(f"{name}/{_SUCCESS_MARKER}")
    ]


def describe_report_pack(spark: SparkSession, output: str) -> DataFrame:
    """Read back each finished report and return its row and column counts."""
    names = list_finished_reports(spark, output)
    if not names:
        raise ConfigurationError(f"{output} holds no finished report.")
    report_dfs = dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: spark.read.parquet(f"{output}/{name}"), names
            ),
        )
    )
    column_counts = [(name, len(df.columns)) for name, df in report_dfs.items()]
    column_counts_df = create_small_df(
        spark, column_counts, "report_name string, column_count int"
    )
    return count_rows(report_dfs, "report_name").join(column_counts_df, "report_name")
