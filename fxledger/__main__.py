"""Load, query and maintain a warehouse, or run any job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame

from fxledger.jobs import JOBS, get_job_summary
from fxledger.operators.calendar import BOOKKEEPING_YEARS, Calendar
from fxledger.operators.relations.model import Reference
from fxledger.operators.relations.named_key import OPERATIONS, KeyOperation
from fxledger.operators.tax import TaxSchedule, parse_scale
from fxledger.plans.calendar.store import store_calendar, get_stored_calendar
from fxledger.plans.history.store import HISTORY_TABLE
from fxledger.plans.intake.landing import (
    WORKBOOK_QUARANTINE_TABLE,
    load_workbooks,
    read_workbooks_as_books,
)
from fxledger.plans.loads.runs import make_feed_quote_source, run_load
from fxledger.plans.maintenance.jobs import maintain_named_key
from fxledger.plans.views import create_views
from fxledger.plans.workspace import register_tables, compact_tables
from fxledger.session import build_session
from fxledger.sources.rate_feed import make_http_feed
from fxledger.sources.workbooks import DEFAULT_SHEET, read_income_workbooks
from fxledger.storage.warehouse import Warehouse

# Maps a job parameter's type annotation to the parser for its command-line value.
_ARG_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TaxSchedule: parse_scale,
}


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless the launcher sets one"
    )
    result_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    result_parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[result_parser])
    common_parser.add_argument(
        "--calendar",
        type=Calendar.fromisoformat,
        help="the days that count; by default those of the warehouse, and where there are none yet"
        f" {BOOKKEEPING_YEARS.first_day}/{BOOKKEEPING_YEARS.last_day}",
    )

    parser = argparse.ArgumentParser(prog="fxledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", parents=[common_parser], help="run a job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'fxledger list'"
    )
    run.add_argument(
        "data_dir", help="folder that holds <table>.parquet, or the root of a warehouse"
    )
    run.add_argument(
        "--warehouse", help="root of the warehouse, for jobs that write tables"
    )
    run.add_argument(
        "--apply",
        action="store_true",
        help="let a job that destroys data change the warehouse",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job",
    )

    load = commands.add_parser(
        "load",
        parents=[common_parser],
        help="load Excel books, with rates from a live feed",
    )
    load.add_argument(
        "workbooks",
        help="folder that holds <ledger id>/<file id>.xlsx, or with --ledger one workbook",
    )
    load.add_argument("warehouse", help="root of the warehouse")
    load.add_argument(
        "--feed", required=True, help="address of the rate feed, without a query"
    )
    load.add_argument(
        "--ledger", type=int, help="the ledger that a single workbook belongs to"
    )
    load.add_argument(
        "--sheet", default=DEFAULT_SHEET, help="the sheet that holds the book"
    )

    sql = commands.add_parser("sql", parents=[common_parser], help="query a warehouse")
    sql.add_argument("warehouse", help="root of the warehouse")
    sql.add_argument(
        "statement", help="Spark SQL over its tables and the view quarter_income"
    )

    maintain = commands.add_parser(
        "maintain",
        parents=[result_parser],
        help="report on, delete, re-point or merge one row",
    )
    maintain.add_argument("warehouse", help="root of the warehouse")
    maintain.add_argument("operation", choices=OPERATIONS)
    maintain.add_argument("table")
    maintain.add_argument("old_key", type=int)
    maintain.add_argument(
        "new_key", type=int, nargs="?", help="the key that takes over"
    )
    maintain.add_argument(
        "--tables", help="folder with the tables that the warehouse doesn't have yet"
    )
    repeatable = {"action": "append", "default": []}
    maintain.add_argument(
        "--reference", type=Reference.parse, metavar="TABLE.COLUMN=PARENT", **repeatable
    )
    maintain.add_argument(
        "--no-moves",
        metavar="TABLE",
        help="a table whose rows keep the old key",
        **repeatable,
    )
    maintain.add_argument(
        "--no-deletes",
        metavar="TABLE",
        help="a table whose rows are never deleted",
        **repeatable,
    )
    maintain.add_argument(
        "--exclude",
        metavar="TABLE",
        help="a table that is barred from both",
        **repeatable,
    )
    maintain.add_argument(
        "--on-conflict",
        choices=("error", "delete"),
        default="error",
        help="if rows can't move",
    )
    maintain.add_argument(
        "--apply", action="store_true", help="change the warehouse, don't just report"
    )

    init = commands.add_parser(
        "init",
        parents=[session_parser],
        help="start a warehouse from a folder of tables",
    )
    init.add_argument(
        "data_dir",
        help="folder that holds <table>.parquet; its files are shared, not copied",
    )
    init.add_argument("warehouse", help="root of the warehouse")

    compact = commands.add_parser(
        "compact",
        parents=[session_parser],
        help="rewrite tables that lie in many folders",
    )
    compact.add_argument("warehouse", help="root of the warehouse")
    return parser


def _get_arg_parser(annotation: object) -> Callable[[str], object] | None:
    return _ARG_PARSERS.get(
        annotation.__args__[0] if isinstance(annotation, UnionType) else annotation
    )


def _parse_job_parameters(args: argparse.Namespace) -> dict[str, object]:
    """Parse the job's optional parameters from the command line. Dates and timestamps use ISO format."""
    job_params = inspect.signature(JOBS[args.job]).parameters
    if args.warehouse and "output_dir" not in job_params:
        raise ValueError(f"{args.job} writes no tables, so it takes no --warehouse")
    if args.apply and "apply" not in job_params:
        raise ValueError(f"{args.job} has no dry run, so it takes no --apply")
    flag_values = {
        "output_dir": args.warehouse,
        "apply": args.apply,
        "calendar": args.calendar,
    }
    parsers = {
        name: _get_arg_parser(job_params[name].annotation)
        for name in list(job_params)[2:]
        if name not in flag_values
    }
    settable_names = [name for name, parser in parsers.items() if parser]
    job_kwargs = {
        name: value for name, value in flag_values.items() if name in job_params
    }
    for name, _, raw_value in (item.partition("=") for item in args.set):
        if name not in settable_names:
            raise ValueError(
                f"{args.job} has no parameter {name}; it has: {', '.join(settable_names) or 'none'}"
            )
        job_kwargs[name] = parsers[name](raw_value)
    return job_kwargs


def _run_load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load the books of the ledgers that have uploads in the input path. ``--calendar`` extends the stored calendar."""
    uploads = read_income_workbooks(warehouse.spark, args.workbooks, args.ledger)
    load_workbooks(
        warehouse, args.workbooks if args.ledger is None else uploads, args.sheet
    )
    rejected = warehouse.read(WORKBOOK_QUARANTINE_TABLE).join(
        uploads, ["ledger_id", "file_id"], "left_semi"
    )
    if args.ledger is not None and (rejected_upload := rejected.first()):
        raise SystemExit(f"{args.workbooks} was rejected: {rejected_upload.reason}")
    snapshot = warehouse.snapshot()
    requested = args.calendar or get_stored_calendar(snapshot)
    existing = (
        requested if snapshot.is_empty(HISTORY_TABLE) else get_stored_calendar(snapshot)
    )
    store_calendar(
        warehouse,
        min(existing.first_day, requested.first_day),
        max(existing.last_day, requested.last_day),
    )
    books = read_workbooks_as_books(warehouse.snapshot()).join(
        uploads.select("ledger_id"), "ledger_id", "left_semi"
    )
    return run_load(
        warehouse,
        books,
        make_feed_quote_source(make_http_feed(args.feed), date.today()),
    )


def _run_maintenance(args: argparse.Namespace) -> DataFrame:
    exclusions = args.no_moves + args.exclude, args.no_deletes + args.exclude
    operation = KeyOperation(
        args.operation,
        args.table,
        args.old_key,
        args.new_key,
        *exclusions,
        args.on_conflict,
    )
    spark = build_session(args.master)
    data_dir = args.tables or args.warehouse
    return maintain_named_key(
        spark, data_dir, args.warehouse, args.apply, operation, args.reference
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fxledger").setLevel(logging.INFO)

    match args.command:
        case "list":
            for name in JOBS:
                print(f"{name:34}{get_job_summary(name)}")
        case "run":
            try:
                job_kwargs = _parse_job_parameters(args)
            except ValueError as error:
                parser.error(str(error))
            _write_or_show(
                JOBS[args.job](build_session(args.master), args.data_dir, **job_kwargs),
                args.result,
            )
        case "load":
            _write_or_show(
                _run_load(Warehouse(build_session(args.master), args.warehouse), args),
                args.result,
            )
        case "sql":
            spark = build_session(args.master)
            create_views(Warehouse(spark, args.warehouse), args.calendar)
            _write_or_show(spark.sql(args.statement), args.result)
        case "maintain":
            _write_or_show(_run_maintenance(args), args.result)
        case "init":
            register_tables(build_session(args.master), args.data_dir, args.warehouse)
        case "compact":
            compact_tables(Warehouse(build_session(args.master), args.warehouse))


if __name__ == "__main__":
    main()
