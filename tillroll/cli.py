"""The `tillroll` CLI for running jobs and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import JobError
from tillroll.plans.customers import queries as customers
from tillroll.plans.estimates import queries as estimates
from tillroll.plans.landing import queries as landing
from tillroll.plans.models import queries as models
from tillroll.plans.quality import queries as quality
from tillroll.plans.report import queries as report
from tillroll.plans.report import steps
from tillroll.plans.report.job import (
    CUSTOMERS_TABLE,
    ORDERS_TABLE,
    report_from_staging,
    run_report_job,
)
from tillroll.plans.sales import queries as sales
from tillroll.plans.upkeep import queries as upkeep
from tillroll.scratch import scratch_scope
from tillroll.session import build_session
from tillroll.sources.csv_files import read_csv
from tillroll.sources.database import Database
from tillroll.sources.reports import read_report
from tillroll.sources.staging import CatalogStaging, LoadMode, Staging
from tillroll.sources.tables import Table
from tillroll.streaming import queries as streaming
from tillroll.streaming.ingest import ingest_orders
from tillroll.streaming.runs import StreamRun

# Read credentials from environment variables to keep the password out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLROLL_DATABASE_USER",
    "password": "TILLROLL_DATABASE_PASSWORD",
}

# Maps each optional query parameter to its argument type and help text.
_QUERY_OPTIONS = {
    "namespace": (str, "where the query keeps its tables; by default a new namespace"),
    "report_folder": (str, "where the report is written; by default a new folder"),
    "through": (
        date.fromisoformat,
        "the last UTC day to run; by default the last one received",
    ),
    "cutoff": (
        date.fromisoformat,
        "the first UTC day to predict (default: %(default)s)",
    ),
    "as_of": (
        date.fromisoformat,
        "the day on whose eve buyers are scored (default: %(default)s)",
    ),
    "share": (float, "the least share of the orders (default: %(default)s)"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `JobError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    # Use the Hive catalog because Spark's default in-memory catalog does not persist tables between runs.
    spark = spark or build_session(
        {"spark.sql.catalogImplementation": "hive", **dict(args.conf)}
    )
    try:
        args.run(spark, args)
    except JobError as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that run on a data folder, keyed by name."""
    return {
        name: query
        for module in (
            report,
            steps,
            landing,
            quality,
            upkeep,
            sales,
            customers,
            streaming,
            estimates,
            models,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    staging = _create_staging(spark, args)
    tables = {
        "customers_table": args.customers_table,
        "orders_table": args.orders_table,
    }
    if args.landing_folder:
        run = run_report_job(
            spark,
            args.landing_folder,
            args.namespace,
            args.report_folder,
            staging,
            **tables,
        )
        print(
            f"The report is in {run.report_path}, and the inputs are in {run.retired_to}."
        )
    else:
        print(
            f"The report is in {report_from_staging(staging, args.namespace, args.report_folder, **tables)}."
        )
    read_report(spark, args.report_folder).orderBy("position").show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    row_count = _create_staging(spark, args).load(
        read_csv(spark, args.extract), args.namespace, args.table, args.mode
    )
    print(f"Loaded {row_count} rows into {args.table}.")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    orders = Table(spark, args.namespace, args.table)
    run = StreamRun(orders.side_folder("checkpoint"), args.every)
    ingest_orders(
        args.landing_folder, orders, run, args.archive_folder
    ).awaitTermination()


@scratch_scope()
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTIONS
    }
    result_df = args.query(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _create_staging(spark: SparkSession, args: argparse.Namespace) -> Staging:
    if not args.jdbc_url:
        return CatalogStaging(spark)
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, args.jdbc_url, credentials)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Load, check and report on a shop's extracts."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    staging = argparse.ArgumentParser(add_help=False)
    staging.add_argument(
        "--namespace", required=True, help="the namespace of the staging tables"
    )
    staging.add_argument(
        "--jdbc-url", help="stage in this database, not in Spark's catalog"
    )

    job = commands.add_parser(
        "report",
        parents=[staging],
        help="load both extracts, write the report, retire them",
    )
    job.add_argument(
        "landing_folder",
        nargs="?",
        help="without one, report on the tables as they are",
    )
    job.add_argument("--report-folder", required=True)
    job.add_argument(
        "--customers-table", default=CUSTOMERS_TABLE, help="default: %(default)s"
    )
    job.add_argument(
        "--orders-table", default=ORDERS_TABLE, help="default: %(default)s"
    )
    job.set_defaults(run=_report)

    load = commands.add_parser(
        "load", parents=[staging], help="load one CSV extract into a staging table"
    )
    load.add_argument("extract")
    load.add_argument("--table", required=True)
    load.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.APPEND
    )
    load.set_defaults(run=_load)

    ingest = commands.add_parser(
        "ingest", help="append each newly landed orders file exactly once"
    )
    ingest.add_argument("landing_folder")
    ingest.add_argument("--namespace", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--archive-folder", help="move consumed files here")
    ingest.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '1 minute'",
    )
    ingest.set_defaults(run=_ingest)

    query_parser = commands.add_parser("query", help="run a query on a data folder")
    query_commands = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_query_registry().items():
        _configure_query_parser(
            query_commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            ),
            query,
        )
    return parser


def _configure_query_parser(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder, not its top to the screen",
    )
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.default is not parameter.empty:
            arg_type, help_text = _QUERY_OPTIONS[name]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
                help=help_text,
            )
    parser.set_defaults(run=_query, query=query)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form KEY=VALUE")
    return key, value
