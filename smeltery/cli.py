"""Command-line interface for schedulers and shells. Each command prints its result as JSON.

The exit status is 0 if the job succeeded or was skipped, 1 if it failed, and 2 for invalid arguments.
"""

import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime
from importlib import import_module

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, substring_index

from smeltery import star
from smeltery.errors import SmelteryError
from smeltery.functions.days import parse_day
from smeltery.jobs import accounts, bronze, gold, silver
from smeltery.jobs.exports import export_sorted_orders, publish_table
from smeltery.jobs.onboarding import onboard_source
from smeltery.jobs.order_feed import apply_order_feed
from smeltery.plans.dimensions import TableRefreshResult, refresh_dimensions
from smeltery.plans.end_to_end import build_star
from smeltery.plans.gold import refresh_star
from smeltery.plans.orders import backfill_orders, catch_up_orders
from smeltery.plans.star_runs import read_star_as_of, run_delivery
from smeltery.schemas import ORDER_ITEMS, ORDERS, START_DAY, STATUS_FEED
from smeltery.session import build_session
from smeltery.sources.archive import Archive
from smeltery.sources.csv_files import CsvLanding
from smeltery.sources.csv_lines import read_lines
from smeltery.sources.landing import filter_well_formed
from smeltery.streaming.layers import stream_bronze_orders, stream_silver_orders
from smeltery.streaming.micro_batches import await_all
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import compact, expire_versions
from smeltery.tables.versioned import VersionedTable


def _parse_source_file(text: str) -> tuple[str, str]:
    source, _, file = text.partition("=")
    if not source or not file:
        raise ArgumentTypeError(f"expected SOURCE=FILE, got {text!r}")
    return source, file


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"smeltery.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"smeltery.queries has no function {name!r}") from error


_LANDING_ARGS = ("landing", "--file", "--single-line")

_ARGUMENTS = {
    "landing": {"help": "the folder with the landed CSV files"},
    "source": {"help": "the name of a CSV file, without .csv, or of a folder of files"},
    "name": {"help": "the name of a bronze table"},
    "keys": {
        "help": "the key columns, separated by commas",
        "type": lambda text: text.split(","),
    },
    "table": {"help": "a table of the lake, such as silver/orders"},
    "path": {"help": "a file or folder"},
    "archive": {"help": "the folder with the archived Parquet tables"},
    "query": {
        "help": "a function of smeltery.queries, such as reports.daily_sales",
        "type": _resolve_query,
    },
    "version": {"help": "a version number", "type": int},
    "keep": {"help": "how many of the newest versions stay readable", "type": int},
    "last_day": {"help": "the last purchase day", "type": parse_day},
    "as_of": {
        "help": "a landing time, such as '2017-10-01 03:00'",
        "type": datetime.fromisoformat,
    },
    "delete_if": {
        "help": "SQL that marks a row as a delete, such as \"order_status = 'canceled'\""
    },
    "--by-name": {
        "help": "accept files that reorder or add columns",
        "action": "store_true",
    },
    "--day": {
        "help": "the day to run for (default: %(default)s)",
        "type": parse_day,
        "default": START_DAY,
    },
    "--first-day": {
        "help": "default: %(default)s",
        "type": parse_day,
        "default": START_DAY,
    },
    "--last-day": {"help": "default: the last day that has orders", "type": parse_day},
    "--append": {"help": "keep the day's earlier ingestions", "action": "store_true"},
    "--start-over": {
        "help": "repeat the finished steps of a stopped run too",
        "action": "store_true",
    },
    "--name": {"help": "the name of the bronze table (default: that of the source)"},
    "--version": {"help": "default: the newest", "type": int},
    "--order-by": {"help": "the columns to sort by", "nargs": "+"},
    "--file": {
        "help": "SOURCE=FILE, if they differ in name",
        "type": _parse_source_file,
        "action": "append",
    },
    "--single-line": {
        "help": "promise that no field has a line break",
        "action": "store_true",
    },
    "--interval": {
        "help": "such as '1 minute' (default: process what is there, and stop)"
    },
    "--output": {"help": "a new Parquet folder for the whole result"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.lake is None and args.run is not _query:
        parser.error("this command needs --lake")
    spark = spark or build_session(args.master)
    try:
        result = args.run(
            Lake(spark, args.lake) if args.lake else Lake.scratch(spark), args
        )
    except (SmelteryError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    else:
        print(
            json.dumps(
                result,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--lake", help="the folder that holds the tables; only query does without"
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _build_landing(lake: Lake, args: Namespace) -> CsvLanding:
    return CsvLanding(
        lake.spark,
        args.landing,
        files=dict(args.file or ()),
        multiline=not args.single_line,
    )


def _table(lake: Lake, args: Namespace) -> VersionedTable:
    return VersionedTable(lake.spark, f"{lake.root}/{args.table}")


def _ingest_orders(lake: Lake, args: Namespace) -> object:
    """Load one purchase day of orders into bronze."""
    return bronze.ingest_orders_day(
        lake, _build_landing(lake, args), args.day, args.append
    )


def _ingest_table(lake: Lake, args: Namespace) -> object:
    """Overwrite a bronze table with a full export."""
    return bronze.ingest_full_load(
        lake, _build_landing(lake, args), args.source, args.name
    )


def _ingest_lines(lake: Lake, args: Namespace) -> object:
    """Load malformed order files line by line, and quarantine invalid lines."""
    return bronze.ingest_order_lines(
        lake, read_lines(lake.spark, args.path), args.by_name
    )


def _onboard(lake: Lake, args: Namespace) -> object:
    """Load a directory of CSV files with no declared schema into bronze and silver."""
    lines = read_lines(lake.spark, f"{args.landing}/{args.source}")
    relative_path = concat(
        lit(f"{args.source}/"), substring_index("file_name", "/", -1)
    )
    return onboard_source(
        lake,
        lines.withColumn("file_name", relative_path),
        args.source,
        args.keys,
        args.name,
    )


def _apply_order_feed(lake: Lake, args: Namespace) -> object:
    """Apply landed orders to silver and the fact table, deleting those that match a condition."""
    orders, items = (
        filter_well_formed(_build_landing(lake, args).records(src), src)
        for src in (ORDERS, ORDER_ITEMS)
    )
    return apply_order_feed(lake, orders, items, expr(args.delete_if))


def _cleanse_orders(lake: Lake, args: Namespace) -> object:
    """Upsert one day of bronze orders into silver."""
    return silver.cleanse_orders_day(lake, args.day)


def _cleanse_table(lake: Lake, args: Namespace) -> object:
    """Overwrite a silver table with its bronze table, deduplicated by key."""
    return silver.cleanse_full_load(lake, args.name, args.keys)


def _model_fact(lake: Lake, args: Namespace) -> object:
    """Upsert the gold sales fact from silver."""
    return gold.refresh_fact(lake)


def _model_dimensions(lake: Lake, args: Namespace) -> object:
    """Upsert both gold dimensions from silver."""
    return {
        dimension.name: gold.refresh_dimension(lake, dimension)
        for dimension in star.DIMENSIONS
    }


def _remove_deleted_facts(lake: Lake, args: Namespace) -> object:
    """Delete gold fact rows whose order items are no longer in silver."""
    return gold.remove_deleted_facts(lake)


def _merge_accounts(lake: Lake, args: Namespace) -> object:
    """Merge new status feed batches into the account table, committing one version per batch."""
    feed = Archive(lake.spark, args.archive).rows(STATUS_FEED)
    return accounts.apply_batches(lake.silver(accounts.ACCOUNTS), feed)


def _stream_orders(lake: Lake, args: Namespace) -> object:
    """Stream new files from the orders directory into bronze and silver."""
    orders = _build_landing(lake, args).stream(ORDERS)
    await_all(
        [
            start(lake, orders, args.interval)
            for start in (stream_bronze_orders, stream_silver_orders)
        ]
    )
    tables = {"bronze": lake.bronze(ORDERS.name), "silver": lake.silver(ORDERS.name)}
    return {
        layer: table.snapshot().table_rows
        for layer, table in tables.items()
        if table.exists()
    }


def _query(lake: Lake, args: Namespace) -> object:
    """Run a built-in report, audit or model on an archive, and print its first rows or write it as Parquet."""
    result = args.query(lake.spark, args.archive)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return {"output": args.output}


def _backfill(lake: Lake, args: Namespace) -> object:
    """Backfill bronze and silver orders for a date range."""
    return backfill_orders(
        lake, _build_landing(lake, args), args.first_day, args.last_day
    )


def _catch_up(lake: Lake, args: Namespace) -> object:
    """Load orders for days that have no successful run yet."""
    return catch_up_orders(
        lake, _build_landing(lake, args), args.first_day, args.last_day
    )


def _refresh_exports(lake: Lake, args: Namespace) -> list[TableRefreshResult]:
    """Load customers, products and order items into bronze and silver."""
    results = refresh_dimensions(lake, _build_landing(lake, args), args.day)
    failures = [
        f"{result.table_name}: {result.error}"
        for result in results
        if not result.succeeded
    ]
    if failures:
        raise SmelteryError("; ".join(failures))
    return results


def _refresh_star(lake: Lake, args: Namespace) -> object:
    """Refresh gold if the order and export loads have both succeeded for the day."""
    return refresh_star(lake, args.day)


def _run_all(lake: Lake, args: Namespace) -> object:
    """Run or resume the full pipeline from landed files to gold."""
    return build_star(
        lake,
        _build_landing(lake, args),
        args.first_day,
        args.last_day,
        resume=not args.start_over,
    )


def _run_delivery(lake: Lake, args: Namespace) -> object:
    """Run all three layers on data landed as of a timestamp, and record the star schema's table versions."""
    return run_delivery(lake, _build_landing(lake, args), args.as_of)


def _show_star(lake: Lake, args: Namespace) -> DataFrame:
    """Print the first rows of the star schema as of a timestamp."""
    return read_star_as_of(lake, args.as_of)


def _publish(lake: Lake, args: Namespace) -> object:
    """Export a table version to a new directory as plain Parquet."""
    return publish_table(_table(lake, args), args.path, args.version)


def _export_orders(lake: Lake, args: Namespace) -> object:
    """Write silver orders to a new directory, sorted by order id."""
    orders = lake.silver(ORDERS.name)
    commit = orders.snapshot()
    export_sorted_orders(orders.read(commit.version), args.path)
    return {"version": commit.version, "rows": commit.table_rows}


def _show(lake: Lake, args: Namespace) -> DataFrame:
    """Print the first rows of a table, optionally at a given version."""
    df = _table(lake, args).read(args.version)
    return df.orderBy(*args.order_by) if args.order_by else df


def _history(lake: Lake, args: Namespace) -> DataFrame:
    """Print the latest commits of a table."""
    return _table(lake, args).history().orderBy("version", ascending=False)


def _restore(lake: Lake, args: Namespace) -> object:
    """Restore a table to an earlier version."""
    return {"version": _table(lake, args).restore(args.version).version}


def _compact(lake: Lake, args: Namespace) -> object:
    """Compact a table's small files."""
    commit = compact(_table(lake, args))
    return {"version": commit.version, "files": len(commit.files)}


def _expire(lake: Lake, args: Namespace) -> object:
    """Expire a table's old versions, and list the files that are no longer needed."""
    return expire_versions(_table(lake, args), args.keep).unused_files


_COMMANDS: dict[str, tuple[Callable[[Lake, Namespace], object], *tuple[str, ...]]] = {
    "ingest-orders": (_ingest_orders, *_LANDING_ARGS, "--day", "--append"),
    "ingest-table": (_ingest_table, *_LANDING_ARGS, "source", "--name"),
    "ingest-lines": (_ingest_lines, "path", "--by-name"),
    "onboard": (_onboard, "landing", "source", "keys", "--name"),
    "apply-order-feed": (_apply_order_feed, *_LANDING_ARGS, "delete_if"),
    "cleanse-orders": (_cleanse_orders, "--day"),
    "cleanse-table": (_cleanse_table, "name", "keys"),
    "model-fact": (_model_fact,),
    "model-dimensions": (_model_dimensions,),
    "remove-deleted-facts": (_remove_deleted_facts,),
    "merge-accounts": (_merge_accounts, "archive"),
    "stream-orders": (_stream_orders, *_LANDING_ARGS, "--interval"),
    "query": (_query, "query", "archive", "--output"),
    "backfill": (_backfill, *_LANDING_ARGS, "--first-day", "--last-day"),
    "catch-up": (_catch_up, *_LANDING_ARGS, "last_day", "--first-day"),
    "refresh-exports": (_refresh_exports, *_LANDING_ARGS, "--day"),
    "refresh-star": (_refresh_star, "--day"),
    "run-all": (_run_all, *_LANDING_ARGS, "--first-day", "--last-day", "--start-over"),
    "run-delivery": (_run_delivery, *_LANDING_ARGS, "as_of"),
    "show-star": (_show_star, "as_of"),
    "publish": (_publish, "table", "path", "--version"),
    "export-orders": (_export_orders, "path"),
    "show": (_show, "table", "--version", "--order-by"),
    "history": (_history, "table"),
    "restore": (_restore, "table", "version"),
    "compact": (_compact, "table"),
    "expire": (_expire, "table", "keep"),
}
