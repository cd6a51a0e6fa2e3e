"""Command-line interface. See ``python -m lendlake --help``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.errors import ConfigurationError, LendlakeError
from lendlake.functions.dates import REPORTING_DATE
from lendlake.loads import (
    calendar,
    customers,
    first_events,
    loans,
    merchants,
    payments,
    upkeep,
)
from lendlake.models import MODELS
from lendlake.plans import (
    creation,
    database_extract,
    database_load,
    exports,
    feeds,
    reload,
    report_pack,
    retention,
)
from lendlake.plans.database_upgrade import describe_schema, upgrade_database
from lendlake.plans.lookup import LOOKUP_KINDS, look_up
from lendlake.reports import REPORTS, STANDARD_REPORTS
from lendlake.reports.audits import warehouse_row_counts
from lendlake.reports.presentation import format_report
from lendlake.runtime import build_session
from lendlake.sources.catalog import register_tables, run_sql
from lendlake.sources.csv_files import write_csv
from lendlake.sources.database import Database
from lendlake.sources.releases import Release
from lendlake.streaming import LIVE_VIEWS
from lendlake.streaming.partitioning import PERIODS, Partitioning
from lendlake.tables import WAREHOUSE_TABLES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Option = tuple[str, dict[str, object]]

LOAD_JOBS = {
    job.__name__: job
    for job in (
        calendar.calendar_extend,
        customers.take_in_customer_files,
        customers.customer_dimension_build,
        customers.customer_dimension_merge,
        merchants.merchant_dimension_build,
        payments.payment_feed_validation,
        payments.transaction_fact_load,
        payments.transaction_status_merge,
        loans.loan_contract_intake,
        loans.loan_snapshot_build,
        loans.loan_fact_load,
        first_events.first_event_flags,
        upkeep.refresh_customer_attributes,
        upkeep.fact_version_repair,
        upkeep.transaction_repeat_cleanup,
    )
}

_COMMANDS: dict[Command, Sequence[Option]] = {}
_CREDENTIAL_ENV_VARS = {
    "user": "LENDLAKE_JDBC_USER",
    "password": "LENDLAKE_JDBC_PASSWORD",
}


def _cast_like_default(default: object, text: str) -> object:
    """Parse ``text`` into a value of the same type as ``default``."""
    if isinstance(default, tuple):
        return tuple(
            _cast_like_default(item, part)
            for item, part in zip(default, text.split(","), strict=True)
        )
    if isinstance(default, bool):
        return bool(["false", "true"].index(text))
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse assignments such as ``as_of=2025-06-30`` into keyword arguments for a job."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default not in (None, parameter.empty)
    }
    overrides = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ConfigurationError(
                f"{job.__name__} has no parameter {name}, only {list(defaults)}."
            )
        try:
            overrides[name] = _cast_like_default(defaults[name], text)
        except ValueError as error:
            raise ConfigurationError(f"{text!r} is no value for {name}.") from error
    return overrides


def _build_database(url: str) -> Database:
    return Database(
        url,
        {
            option: os.environ[env_var]
            for option, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        },
    )


def _option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


def _name_argument(choices: dict) -> Option:
    return _option(
        "name", f"one of: {', '.join(choices)}", choices=choices, metavar="name"
    )


def _register_command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it. Commands that return a DataFrame must include ``_ROWS``."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return decorator


_WAREHOUSE = _option("--warehouse", "location of the warehouse", required=True)
_OPTIONAL_WAREHOUSE = _option(
    "--warehouse", "location of the warehouse; leave out for a dry run"
)
_WAREHOUSE_OR_EXTRACTS = _option(
    "--warehouse", "location of the warehouse, or a folder of extracts", required=True
)
_SOURCE = _option("--source", "folder with the input", required=True)
_RUN_ID = _option("--run-id", "restart with the same id to skip finished steps")
_AS_OF = _option(
    "--as-of", "the reporting day", type=date.fromisoformat, default=REPORTING_DATE
)
_PREFIX = _option("--prefix", "put before the namespace names dim and fact", default="")
_SET = _option(
    "--set", "change a default", action="append", default=[], metavar="PARAMETER=VALUE"
)
_OUTPUT = _option("--output", "folder to write to", required=True)
_OPTIONAL_OUTPUT = _option(
    "--output", "write the whole result to this new folder instead of showing it"
)
_URL = _option(
    "--url",
    f"JDBC connection string; also see {', '.join(_CREDENTIAL_ENV_VARS.values())}",
    required=True,
)
_ROWS = _option("--rows", "how many rows of the result to show", type=int, default=30)


@_register_command(
    _WAREHOUSE,
    _option("--seeds", "take channels and loan states from this extract"),
    _PREFIX,
    _ROWS,
)
def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create an empty warehouse with its catalogs."""
    creation.create_warehouse(spark, args.warehouse, args.seeds, args.prefix)
    return warehouse_row_counts(spark, args.warehouse)


@_register_command(_SOURCE, _OPTIONAL_WAREHOUSE, _RUN_ID, _ROWS)
def _reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload the fact tables and four dimensions from an extract, assigning new surrogate keys."""
    return reload.warehouse_full_reload(spark, args.source, args.warehouse, args.run_id)


@_register_command(_SOURCE, _WAREHOUSE, _RUN_ID, _ROWS)
def _copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite all tables with exact copies from an extract or another warehouse."""
    reload.copy_warehouse(spark, args.source, args.warehouse, args.run_id)
    return reload.describe_contents(spark, args.warehouse)


@_register_command(_SOURCE, _OPTIONAL_WAREHOUSE, _RUN_ID, _AS_OF, _ROWS)
def _feeds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all four feeds as one release."""
    return feeds.warehouse_build_from_feeds(
        spark, args.source, args.warehouse, args.run_id, args.as_of
    )


@_register_command(_name_argument(LOAD_JOBS), _SOURCE, _OPTIONAL_WAREHOUSE, _SET, _ROWS)
def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a single load or maintenance job."""
    job = LOAD_JOBS[args.name]
    return job(
        spark, args.source, args.warehouse, **_parse_job_parameters(job, args.set)
    )


@_register_command(_WAREHOUSE, _ROWS)
def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reprocess quarantined payments whose customer or date dimension rows have since arrived."""
    return payments.replay_quarantine(spark, args.warehouse)


@_register_command(
    _name_argument(LOOKUP_KINDS),
    _option("ids", "the source's ids", nargs="+"),
    _WAREHOUSE_OR_EXTRACTS,
    _ROWS,
)
def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show all warehouse records for a customer, payment or loan."""
    return look_up(spark, args.warehouse, args.name, *args.ids).orderBy(
        "lookup_id", "table_name", "row_on", "row_key"
    )


@_register_command(
    _option("query", "a query over dim.* and fact.*"),
    _WAREHOUSE,
    _PREFIX,
    _OPTIONAL_OUTPUT,
    _ROWS,
)
def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show the result of a SQL query, or write it as Parquet."""
    result = run_sql(spark, args.warehouse, args.query, args.prefix)
    return result.write.parquet(args.output) if args.output else result


@_register_command(
    _name_argument(LIVE_VIEWS),
    _option("--inbox", "folder that receives Parquet files", required=True),
    _option("--every", "keep running at this interval, such as '1 minute'"),
    _option(
        "--state-partitions",
        "how many tasks share the state; fixed by the first run",
        type=int,
    ),
    _option(
        "--period",
        "the time that a partition of the view spans; fixed by the first run",
        choices=PERIODS,
    ),
    _option(
        "--hashes",
        "how many partitions share the rows without a time; fixed by the first run",
        type=int,
    ),
    _OUTPUT,
    _ROWS,
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a live view from a feed's inbox folder."""
    overrides = {
        name: value
        for name in ("period", "hashes")
        if (value := getattr(args, name)) is not None
    }
    view = LIVE_VIEWS[args.name](
        spark,
        args.output,
        args.state_partitions,
        Partitioning(**overrides) if overrides else None,
    )
    view.follow_inbox(args.inbox, args.every).awaitTermination()
    return view.read()


@_register_command(
    _name_argument(REPORTS),
    _WAREHOUSE_OR_EXTRACTS,
    _option(
        "--localized", "show headline numbers in Spanish notation", action="store_true"
    ),
    _SET,
    _OPTIONAL_OUTPUT,
    _ROWS,
)
def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show one report, or write it as CSV."""
    report = REPORTS[args.name]
    result = format_report(
        args.name,
        report(spark, args.warehouse, **_parse_job_parameters(report, args.set)),
        args.localized,
    )
    return write_csv(result, args.output) if args.output else result


@_register_command(
    _option("names", "by default the 23 standard reports", nargs="*"),
    _WAREHOUSE_OR_EXTRACTS,
    _OUTPUT,
    _AS_OF,
    _ROWS,
)
def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a set of reports as Parquet, resuming where an earlier run stopped."""
    report_pack.run_report_pack(
        spark, args.warehouse, args.output, args.names or STANDARD_REPORTS, args.as_of
    )
    return report_pack.describe_report_pack(spark, args.output)


@_register_command(
    _name_argument(MODELS),
    _WAREHOUSE_OR_EXTRACTS,
    _option(
        "--model-folder",
        "score with the model kept here; if there is none, train and keep one",
    ),
    _SET,
    _OPTIONAL_OUTPUT,
    _ROWS,
)
def _model(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Train a model, and show its scores or write them as Parquet."""
    model = MODELS[args.name]
    scores = model(
        spark,
        args.warehouse,
        model_folder=args.model_folder,
        **_parse_job_parameters(model, args.set),
    )
    return scores.write.parquet(args.output) if args.output else scores


@_register_command(_WAREHOUSE_OR_EXTRACTS, _OUTPUT, _ROWS)
def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the monthly volume report as a CSV file with Spanish number formatting."""
    return exports.localized_report_export(spark, args.warehouse, args.output)


@_register_command(
    _WAREHOUSE_OR_EXTRACTS,
    _URL,
    _option(
        "--tables",
        "also replace these",
        nargs="+",
        default=[],
        choices=[table.name for table in WAREHOUSE_TABLES],
    ),
    _ROWS,
)
def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the monthly channel totals into a database."""
    database = _build_database(args.url)
    exports.publish_tables(
        spark,
        args.warehouse,
        database,
        [table for table in WAREHOUSE_TABLES if table.name in args.tables],
    )
    return exports.database_publish(spark, args.warehouse, database)


@_register_command(
    _SOURCE,
    _URL,
    _option("--warehouse", "location that keeps the validated and the rejected rows"),
    _ROWS,
)
def _push(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Atomically replace the fact tables and four dimensions in a database."""
    database_load.load_database(
        spark, args.source, _build_database(args.url), args.warehouse
    )
    return database_load.describe_database(spark, _build_database(args.url))


@_register_command(_URL, _WAREHOUSE, _ROWS)
def _pull(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the warehouse from a database, fetching only fact rows that are not already stored."""
    return database_extract.extract_database(
        spark, _build_database(args.url), args.warehouse
    )


@_register_command(_URL, _ROWS)
def _upgrade(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add missing column defaults and secondary indexes to a database."""
    upgrade_database(spark, _build_database(args.url))
    return describe_schema(spark, _build_database(args.url))


@_register_command(
    _WAREHOUSE,
    _option(
        "--most-folders",
        "merge the folders of a partition that has more",
        type=int,
        default=8,
    ),
)
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small folders left by repeated loads."""
    retention.compact_tables(spark, args.warehouse, args.most_folders)


@_register_command(_WAREHOUSE, _PREFIX)
def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Point the Spark catalog's dim and fact tables at the latest release."""
    register_tables(Release(spark, args.warehouse), args.prefix)


@_register_command(
    _WAREHOUSE,
    _option("--keep", "how many releases to keep readable", type=int, default=7),
)
def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders not referenced by any recent release, one per line. Nothing is deleted."""
    for folder in retention.find_unreferenced_folders(spark, args.warehouse, args.keep):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendlake", description="A lending and payments warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            result.show(args.rows, truncate=False)
    except LendlakeError as error:
        print(f"lendlake: {error}", file=sys.stderr)
        return 1
    return 0
