"""The command line: load the warehouse's layers, copy them to a database and run queries.

Secrets are read from the environment, so that they appear in no process list or scheduler log:
STARMART_API_TOKEN, STARMART_DB_USER and STARMART_DB_PASSWORD.
"""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.catalog import discover_queries
from starmart.operators.constraints import ConstraintViolation, compute_key_statistics
from starmart.operators.pages import IncompletePull
from starmart.plans.bronze import load_bronze, load_record_files
from starmart.plans.database import (
    export_warehouse,
    import_bronze,
    read_layer,
    reload_database_silver,
)
from starmart.plans.gold import load_gold, load_gold_strict, build_quarantine_report
from starmart.plans.silver import load_silver
from starmart.plans.warehouse import Reload, Warehouse
from starmart.session import build_session
from starmart.sources.exports import read_table
from starmart.sources.jdbc import PORTUGUESE_NAMES, Database
from starmart.sources.paged_api import get_api_responses
from starmart.tables import (
    BRONZE_ORDERS,
    LAYERS,
    ORDER_RECORDS,
    SHOP_TIMEZONE,
    SILVER_TABLES,
)

log = logging.getLogger(__name__)

# The exit status of a load that was refused because of its data, as opposed to one that crashed.
EXIT_REJECTED = 3

_SHOW_MAX_ROWS = 20
_SHOW_MAX_CHARS = 60


def run(options: Namespace) -> None:
    """Reload bronze, silver and gold from the API."""
    warehouse = _open_warehouse(options)
    reload = Reload(
        warehouse,
        options.run_time,
        options.run_id,
        strict=options.strict,
        latest_only=options.latest_only,
    )
    log.info("Should this run stop, continue it with --run-id %s", reload.run_id)
    reload.from_api(lambda: _fetch_api_responses(warehouse, options), options.on_error)
    layer_order = F.array_position(F.lit(list(LAYERS)), F.col("layer"))
    warehouse.inventory().orderBy(layer_order, "table_name").show(truncate=False)


def bronze(options: Namespace) -> None:
    """Replace bronze from the API, from record files or from a database."""
    warehouse = _open_warehouse(options)
    spark, store = warehouse.spark, warehouse.bronze
    if options.api:
        load_bronze(
            _fetch_api_responses(warehouse, options),
            store,
            options.run_time,
            options.on_error,
        )
    elif options.records:
        load_record_files(
            read_table(spark, options.records, ORDER_RECORDS), store, options.run_time
        )
    else:
        import_bronze(_open_database(spark, options), store, options.split_by)


def silver(options: Namespace) -> None:
    """Replace the four silver tables from bronze, in a warehouse or in a database."""
    if options.jdbc_url:
        reload_database_silver(
            _open_database(build_session(), options), options.latest_only
        )
        return
    warehouse = _open_warehouse(options)
    load_silver(
        warehouse.bronze.read(BRONZE_ORDERS.name), warehouse.silver, options.latest_only
    )
    compute_key_statistics(warehouse.silver.read_together(SILVER_TABLES)).show(
        truncate=False
    )


def gold(options: Namespace) -> None:
    """Replace the star from the warehouse's silver tables, or from those of a database."""
    warehouse = _open_warehouse(options)
    load = load_gold_strict if options.strict else load_gold
    if options.jdbc_url:
        tables = read_layer(_open_database(warehouse.spark, options), "silver")
    else:
        tables = warehouse.silver.read_together(SILVER_TABLES)
    load(tables, warehouse.gold, options.run_time)
    build_quarantine_report(warehouse.gold).show(truncate=False)


def export(options: Namespace) -> None:
    """Replace the nine tables in a database by the published ones."""
    warehouse = _open_warehouse(options)
    export_warehouse(warehouse, _open_database(warehouse.spark, options))


def sql(options: Namespace) -> None:
    """Run a statement over the published tables, such as gold.fact_orders."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    _save_or_show(warehouse.spark.sql(options.statement), options)


def query(options: Namespace) -> None:
    """Run a named query over a data folder or a warehouse."""
    function = discover_queries()[options.name]
    accepted = inspect.signature(function).parameters
    if options.output and "output" not in accepted:
        raise SystemExit(
            f"{options.name} keeps no tables of its own; use --save to store its result"
        )
    arguments = {
        name: getattr(options, name)
        for name in ("output", "run_time")
        if name in accepted
    }
    _save_or_show(function(build_session(), options.data, **arguments), options)


def queries(options: Namespace) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ConstraintViolation, IncompletePull) as refusal:
        log.error("The load was refused: %s", refusal)
        return EXIT_REJECTED
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable[[Namespace], None], *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        own.set_defaults(command=function)
        for add_options in shared:
            add_options(own)
        return own

    api_help = "the API's address, or a Parquet path of recorded responses"
    own = command(
        run,
        _warehouse_option,
        _run_time_option,
        _api_options,
        _latest_only_option,
        _strict_option,
    )
    own.add_argument("--api", required=True, help=api_help)
    own.add_argument(
        "--run-id", help="names the run; giving an earlier run's id continues it"
    )

    own = command(
        bronze, _warehouse_option, _run_time_option, _api_options, _database_options
    )
    source = own.add_mutually_exclusive_group(required=True)
    source.add_argument("--api", help=api_help)
    source.add_argument("--records", help="a Parquet path of raw order records")
    source.add_argument("--jdbc-url", help="a database that holds a bronze table")
    own.add_argument(
        "--split-by",
        nargs="+",
        default=(),
        help="the columns to read that table in parallel by",
    )

    place = command(
        silver, _latest_only_option, _database_options
    ).add_mutually_exclusive_group(required=True)
    place.add_argument("--warehouse", help="the warehouse's root folder")
    place.add_argument(
        "--jdbc-url", help="a database that holds a bronze table and is to hold silver"
    )

    own = command(
        gold, _warehouse_option, _run_time_option, _strict_option, _database_options
    )
    own.add_argument("--jdbc-url", help="a database that holds the silver tables")

    command(export, _warehouse_option, _database_options).add_argument(
        "--jdbc-url", required=True
    )
    command(sql, _warehouse_option, _save_option).add_argument("statement")

    own = command(query, _save_option, _run_time_option)
    own.add_argument("name", choices=discover_queries(), metavar="NAME")
    own.add_argument("--data", required=True, help="the folder to read")
    own.add_argument(
        "--output",
        help="where a job keeps its tables; give it again to continue from them",
    )

    command(queries)
    return parser


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )


def _run_time_option(parser: ArgumentParser) -> None:
    now = datetime.now(ZoneInfo(SHOP_TIMEZONE)).replace(tzinfo=None)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="the load stamp (default: now)",
    )


def _latest_only_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--latest-only",
        action="store_true",
        help="keep only the latest state of each key in silver",
    )


def _strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole star instead of quarantining rows",
    )


def _save_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )


def _api_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pause",
        type=float,
        default=1.0,
        help="seconds between two requests (default: 1)",
    )
    on_error = (
        "when a pull breaks off: fail (the default), or load the pages before the break"
    )
    parser.add_argument(
        "--on-error", choices=("raise", "stop"), default="raise", help=on_error
    )


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="database connections per table (default: 8)",
    )
    parser.add_argument(
        "--portuguese-names",
        action="store_true",
        help="use names such as gold.fato_pedidos there",
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _fetch_api_responses(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return get_api_responses(
        warehouse.bronze,
        options.api,
        os.environ.get("STARMART_API_TOKEN", ""),
        options.pause,
    )


def _open_database(spark: SparkSession, options: Namespace) -> Database:
    user = os.environ.get("STARMART_DB_USER")
    password = os.environ.get("STARMART_DB_PASSWORD")
    names = PORTUGUESE_NAMES if options.portuguese_names else {}
    return Database(spark, options.jdbc_url, user, password, options.connections, names)


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_SHOW_MAX_ROWS, truncate=_SHOW_MAX_CHARS)
