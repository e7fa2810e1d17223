"""Command-line interface to list and run jobs, and to load and maintain a warehouse."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starload.errors import StarloadError
from starload.functions.dates import CALENDAR_START, ONE_DAY, get_load_day, parse_day
from starload.ingest.imports import import_query
from starload.jobs import JOBS
from starload.maintenance.facts import compact_and_rekey
from starload.maintenance.rollback import roll_back_warehouse
from starload.operators.dimension import KeyMode
from starload.plans.catalog_tables import clustered_database, publish_clustered
from starload.plans.daily import DailyLoad, catch_up, get_catch_up_start
from starload.plans.initial import run_initial_load
from starload.plans.nightly import (
    ImportFiles,
    NightlySource,
    SourceDatabase,
    backfill_late_orders,
)
from starload.plans.warehouse import Warehouse
from starload.quality.dimensions import find_integrity_violations
from starload.quality.facts import find_invalid_foreign_keys
from starload.runtime import materialize
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.session import build_session
from starload.sources.catalog import Database
from starload.sources.folders import Folder
from starload.sources.relational import JdbcDatabase
from starload.sources.text_files import read_text_lines

_PARSERS: dict[type, Callable[[str], Any]] = {
    date: parse_day,
    int: int,
    float: float,
    str: str,
}
# Maps each source table (or import folder) name to its integer key column.
_SOURCE_KEYS = {
    "customer": "customer_number",
    "product": "product_code",
    "sales_order": "order_number",
}
_JDBC_HELP = "JSON with url, other JDBC options, and under tables any other source table or query"
_RANGES_HELP = "parallel ranges per source table; default: by its number of rows"
_BUCKETS_HELP = (
    "publish tables that are clustered into this many buckets, instead of views"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        options.command(options)
    except (StarloadError, AnalysisException) as error:
        sys.exit(f"starload: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="show every job").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run one job on a folder of input tables")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="such as top=3"
    )
    run.add_argument(
        "--output", help="a new folder for the result as Parquet; default: show some"
    )

    load = commands.add_parser(
        "load", help="stage the sources and load a warehouse from them"
    )
    load.set_defaults(command=_load_warehouse)
    load.add_argument("root", help="the warehouse's folder")
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--jdbc", metavar="FILE", help=_JDBC_HELP)
    source_group.add_argument(
        "--files", metavar="DIR", help="has customer/, product/ and sales_order/"
    )
    date_group = load.add_mutually_exclusive_group()
    date_group.add_argument(
        "--initial", action="store_true", help="load all history, the first time"
    )
    date_group.add_argument(
        "--run-date", type=parse_day, help="load the day before; default: today"
    )
    mode_group = load.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--redo", action="store_true", help="also repeat the steps that finished"
    )
    mode_group.add_argument(
        "--catch-up", action="store_true", help="first load the days that were missed"
    )
    mode_group.add_argument(
        "--allow-gap", action="store_true", help="leave missed days without facts"
    )
    load.add_argument(
        "--key-mode", type=KeyMode, choices=list(KeyMode), default=KeyMode.SEQUENCE
    )
    load.add_argument("--ranges", type=int, help=_RANGES_HELP)
    load.add_argument(
        "--late", action="store_true", help="also rebuild days with late orders"
    )
    load.add_argument("--database", help="publish the tables in this catalog database")
    load.add_argument("--buckets", type=int, help=_BUCKETS_HELP)

    publish = commands.add_parser("publish", help="bring a catalog database up to date")
    publish.set_defaults(
        command=lambda options: _publish(
            _require_loaded_warehouse(options.root), options
        )
    )
    publish.add_argument("root", help="the warehouse's folder")
    publish.add_argument("database")
    publish.add_argument("--buckets", type=int, help=_BUCKETS_HELP)

    stage = commands.add_parser(
        "import", help="stage the result of a query on the source"
    )
    stage.set_defaults(command=_import_query)
    stage.add_argument("root", help="the warehouse's folder")
    stage.add_argument("target", help="the name of the staging table")
    stage.add_argument("--jdbc", metavar="FILE", required=True, help=_JDBC_HELP)
    stage.add_argument("--query", required=True, help="in the source's own SQL")
    stage.add_argument(
        "--split-by", required=True, help="an integer column of the result"
    )
    stage.add_argument("--ranges", type=int, help=_RANGES_HELP)

    rollback = commands.add_parser(
        "rollback", help="undo the loads after a day in all tables"
    )
    rollback.set_defaults(command=_roll_back)
    rollback.add_argument("root", help="the warehouse's folder")
    rollback.add_argument("last_good_day", type=parse_day)

    audit = commands.add_parser(
        "audit", help="check a warehouse; the exit status is 1 on damage"
    )
    audit.set_defaults(command=_audit_warehouse)
    audit.add_argument("root", help="the warehouse's folder")

    compact = commands.add_parser(
        "compact", help="merge product versions that change nothing"
    )
    compact.set_defaults(
        command=lambda options: compact_and_rekey(
            _require_loaded_warehouse(options.root)
        )
    )
    compact.add_argument("root", help="the warehouse's folder")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = dict(
        _parse_parameter(job, argument) for argument in options.parameters
    )
    result_df = job(build_session(), options.data_dir, **parameters)
    if options.output:
        result_df.write.parquet(options.output, mode="errorifexists")
    else:
        result_df.show(truncate=40)


def _parse_parameter(job: Callable, argument: str) -> tuple[str, Any]:
    """Parse a ``name=value`` argument, converting the value to the job's annotated type."""
    parsers = {}
    for parameter in inspect.signature(job).parameters.values():
        annotation = parameter.annotation
        value_type = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        if parameter.kind is parameter.KEYWORD_ONLY and value_type in _PARSERS:
            parsers[parameter.name] = _PARSERS[value_type]
    name, _, value = argument.partition("=")
    if name not in parsers or not value:
        usage = (
            ", ".join(f"{param_name}=..." for param_name in parsers) or "no parameters"
        )
        raise StarloadError(f"cannot use {argument!r}: {job.__name__} takes {usage}")
    try:
        return name, parsers[name](value)
    except ValueError as error:
        raise StarloadError(f"cannot use {argument!r}: {error}") from error


def _load_warehouse(options: argparse.Namespace) -> None:
    if options.buckets and not options.database:
        raise StarloadError("--buckets needs a --database to publish in")
    warehouse = Warehouse(Folder(build_session(), options.root))
    load_day = CALENDAR_START if options.initial else get_load_day(options.run_date)
    source = _build_source(warehouse.spark, options)
    first_day = min(
        options.catch_up and get_catch_up_start(warehouse) or load_day, load_day
    )
    staged = source.stage(warehouse.root, first_day)
    staged.require_members()
    warehouse.ensure_calendar()
    load = DailyLoad(warehouse, staged, load_day, options.key_mode, options.allow_gap)
    if options.initial:
        run_initial_load(warehouse, staged, options.key_mode)
    elif options.redo:
        load.redo()
    else:
        # The source keeps no history, so missed days are backfilled from the current extracts.
        catch_up_end = load_day - ONE_DAY
        catch_up(
            warehouse,
            lambda _: staged,
            first_day,
            catch_up_end,
            key_mode=options.key_mode,
        )
        load.run()
    if options.late:
        print(
            f"rebuilt {len(backfill_late_orders(warehouse, source, load_day))} earlier day(s)"
        )
    if options.database:
        _publish(warehouse, options)
    print("loaded all history" if options.initial else f"loaded {load_day}")


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.buckets:
        database = clustered_database(warehouse, options.database)
        publish_clustered(warehouse, database, options.buckets)
    else:
        warehouse.publish_in(
            Database.create(warehouse.root / "catalog", options.database)
        )


def _build_source(spark: SparkSession, options: argparse.Namespace) -> NightlySource:
    if options.files:
        line_dfs = [
            read_text_lines(spark, f"{options.files}/{name}") for name in _SOURCE_KEYS
        ]
        return ImportFiles(*line_dfs)
    database, table_names = _connect(spark, options.jdbc)
    tables = [
        database.table(table_names.get(name, name), key)
        for name, key in _SOURCE_KEYS.items()
    ]
    return SourceDatabase(*tables, options.ranges)


def _connect(
    spark: SparkSession, settings_file: str
) -> tuple[JdbcDatabase, dict[str, str]]:
    # Read the settings from a file to keep passwords out of the process list.
    try:
        settings = json.loads(Path(settings_file).read_text(encoding="utf-8"))
        url = settings.pop("url")
        table_names = settings.pop("tables", {})
    except (OSError, ValueError, KeyError) as error:
        raise StarloadError(
            f"{settings_file} must be a readable JSON object with a url"
        ) from error
    return JdbcDatabase(spark, url, settings), table_names


def _import_query(options: argparse.Namespace) -> None:
    root = Folder(build_session(), options.root)
    database, _ = _connect(root.spark, options.jdbc)
    query = options.query
    split_by = options.split_by
    ranges = options.ranges
    staging = import_query(database, query, split_by, ranges, root, options.target)
    print(f"staged in {staging.folder.path}")


def _roll_back(options: argparse.Namespace) -> None:
    rolled_back_days = roll_back_warehouse(
        _require_loaded_warehouse(options.root), options.last_good_day
    )
    print(f"to be loaded again: {', '.join(map(str, rolled_back_days)) or 'no day'}")


def _audit_warehouse(options: argparse.Namespace) -> None:
    warehouse = _require_loaded_warehouse(options.root)
    violations_by_table = {
        "dim_customer": find_integrity_violations(
            warehouse.dim_customer.read(), CUSTOMERS
        ),
        "dim_product": find_integrity_violations(
            warehouse.dim_product.read(), PRODUCTS
        ),
        "fact_sales_order": find_invalid_foreign_keys(warehouse),
    }
    failed_tables = []
    for name, violations_df in violations_by_table.items():
        violations_df = materialize(violations_df)
        print(f"{name}: {violations_df.count()} finding(s)")
        if not violations_df.isEmpty():
            violations_df.show()
            failed_tables.append(name)
    if failed_tables:
        raise StarloadError(f"the audit found damage in {', '.join(failed_tables)}")


def _require_loaded_warehouse(root: str) -> Warehouse:
    warehouse = Warehouse(Folder(build_session(), root))
    if not warehouse.dim_product.labels():
        raise StarloadError(f"{root} holds no loaded warehouse")
    return warehouse
