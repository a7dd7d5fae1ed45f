"""Command line for the fraud warehouse: build it, report from it, and run any single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fraudloom import schemas
from fraudloom.config import DEFAULTS, RiskConfig, Scoring
from fraudloom.operators import validation
from fraudloom.plans import upkeep
from fraudloom.plans.audit import audit
from fraudloom.plans.backfill import DailyScores
from fraudloom.plans.documentation import write_catalog
from fraudloom.plans.incremental import ChangedRulesError
from fraudloom.plans.reporting import REPORTS, report
from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries.registry import QUERIES
from fraudloom.session import build_session
from fraudloom.sources import catalog
from fraudloom.sources.inputs import MissingColumnsError, read_with_schema
from fraudloom.sources.tables import TableNotFoundError

# Parsers for NAME=VALUE options, keyed by the parameter's type annotation.
_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
    RiskConfig: RiskConfig.from_toml,
}

_USER_ERRORS = (
    catalog.NotAQueryError,
    ChangedRulesError,
    MissingColumnsError,
    TableNotFoundError,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fraudloom").setLevel(logging.INFO)
    if args.command == "list":
        _list_names()
        return
    try:
        result = args.handler(build_session(), args)
    except _USER_ERRORS as error:
        raise SystemExit(str(error)) from error
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, validate and export the warehouse, and print the run summary."""
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.run(
        args.transactions, args.profiles, _build_config(args), args.full_refresh
    ).summary


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update the tables and the export, skipping data quality checks, and summarize the export."""
    return Warehouse(spark, args.warehouse).update(
        args.transactions, args.profiles, _build_config(args)
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a data catalog of the existing tables, with their columns, sizes and lineage."""
    return write_catalog(Warehouse(spark, args.warehouse))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the stored gold tables as Parquet."""
    return Warehouse(spark, args.warehouse).export(
        args.to, stop_on_error=not args.keep_going
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL query against the staging views and existing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    view_names = catalog.replace_published_views(
        spark, warehouse.tables() | warehouse.records()
    )
    try:
        return catalog.run_read_only(spark, args.statement)
    except AnalysisException as error:
        raise SystemExit(
            f"{error.getMessage()}\nThe warehouse holds: {', '.join(view_names) or 'nothing'}"
        ) from error


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the stored gold tables and reconcile all ingested records by month."""
    return audit(Warehouse(spark, args.warehouse), args.to).orderBy("month")


def _maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files left by streaming writes and upserts."""
    return (upkeep.superseded_folders if args.superseded else upkeep.maintain)(
        spark, args.warehouse
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a report from the stored tables."""
    return report(
        Warehouse(spark, args.warehouse),
        args.name,
        **_parse_options(REPORTS[args.name].build, args.set),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a date range in a date-partitioned score table."""
    raw_df = read_with_schema(spark, args.transactions, schemas.RAW_TRANSACTIONS)
    table = DailyScores(spark, args.table)
    table.backfill(
        validation.valid_transactions(raw_df),
        args.first,
        args.last,
        _build_config(args),
    )
    totals = table.daily_totals()
    return totals.filter(
        totals.transaction_date.between(args.first, args.last)
    ).orderBy("transaction_date")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job, stream or report directly on a directory of raw inputs."""
    return QUERIES[args.name](
        spark, args.data, **_parse_options(QUERIES[args.name], args.set)
    )


def _list_names() -> None:
    for name, query in QUERIES.items():
        print(
            f"{name + (' *' if name in REPORTS else ''):34}{inspect.getdoc(query).splitlines()[0]}"
        )
    print("\n* also available from a stored warehouse, through the report command")


def _build_config(args: argparse.Namespace) -> RiskConfig:
    config = RiskConfig.from_toml(args.config) if args.config else DEFAULTS
    scoring = Scoring(
        *(args.weights or config.scoring.weights),
        *(args.cutoffs or config.scoring.cutoffs),
    )
    return replace(config, scoring=scoring)


def _parse_options(
    function: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE strings into keyword arguments for the function's optional parameters."""
    converters = {
        name: _OPTION_TYPES[parameter.annotation]
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _OPTION_TYPES
    }
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in converters:
            raise SystemExit(
                f"unknown option {name!r}; {function.__name__} takes: {', '.join(converters) or 'none'}"
            )
        options[name] = converters[name](raw_value)
    return options


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    output.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the tables are stored",
    )
    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument(
        "--transactions",
        required=True,
        metavar="PATH",
        help="raw transactions as Parquet",
    )
    scoring.add_argument(
        "--config", metavar="FILE", help="detector and score settings as TOML"
    )
    scoring.add_argument(
        "--weights", type=int, nargs=3, metavar=("TRAVEL", "VELOCITY", "DRIFT")
    )
    scoring.add_argument(
        "--cutoffs", type=int, nargs=3, metavar=("CRITICAL", "HIGH", "MEDIUM")
    )
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an optional parameter",
    )

    parser = argparse.ArgumentParser(prog="fraudloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List all queries and reports.")

    def add_cmd(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, output]
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_cmd("run", _run, warehouse, scoring)
    run.add_argument(
        "--profiles", required=True, metavar="PATH", help="user profiles as Parquet"
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the detector tables instead of appending",
    )

    update = add_cmd("update", _update, warehouse, scoring)
    update.add_argument(
        "--profiles", required=True, metavar="PATH", help="user profiles as Parquet"
    )

    add_cmd("catalog", _catalog, warehouse)

    export = add_cmd("export", _export, warehouse)
    export.add_argument("--to", required=True, metavar="FOLDER")
    export.add_argument(
        "--keep-going",
        action="store_true",
        help="warn of a failed table instead of stopping",
    )

    add_cmd("sql", _sql, warehouse).add_argument("statement")

    add_cmd("audit", _audit, warehouse).add_argument(
        "--to", required=True, metavar="FOLDER", help="for the export"
    )

    maintain = add_cmd("maintain", _maintain, warehouse)
    maintain.add_argument(
        "--superseded",
        action="store_true",
        help="only list the folders that nothing needs any more",
    )

    add_cmd("report", _report, warehouse, options).add_argument(
        "name", choices=REPORTS, metavar="NAME"
    )

    backfill = add_cmd("backfill", _backfill, scoring)
    backfill.add_argument("--table", required=True, metavar="FOLDER")
    backfill.add_argument(
        "--first", required=True, type=date.fromisoformat, metavar="DATE"
    )
    backfill.add_argument(
        "--last", required=True, type=date.fromisoformat, metavar="DATE"
    )

    query = add_cmd("query", _query, options)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds raw_transactions.parquet and the others",
    )
    return parser
