"""Command-line interface: `python -m tillhouse COMMAND --help`.

Each command is a function below whose parameters define its options.
"""

import argparse
import inspect
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import exchange, upkeep
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.checkup import check_warehouse
from tillhouse.jobs.dashboard import publish_mart, refresh_dashboard
from tillhouse.jobs.database_transfer import transfer_between
from tillhouse.jobs.explore import explore
from tillhouse.jobs.fetch import fetch
from tillhouse.jobs.ingest import ingest_folder, ingest_rows
from tillhouse.jobs.nightly import DownloadsFailedError, run_nightly
from tillhouse.jobs.transfer import transfer
from tillhouse.operators.members import stack_members, with_dimension_values
from tillhouse.plans import get_all_queries
from tillhouse.session import get_session
from tillhouse.sources.database import Database
from tillhouse.sources.feed_csv import FeedFiles, write_feed_csv
from tillhouse.sources.http import request_deliveries
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.rows import create_local_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.synthetic import generate_feed
from tillhouse.streaming.loads import stream_committed_sales, stream_landing_folder
from tillhouse.warehouse import Warehouse, schemas
from tillhouse.warehouse.audit import utc_now

COMMANDS: dict[str, Callable] = {}

_OPTION_HELP = {
    "archive": "folder that loaded files move to",
    "checkpoint": "folder in which the stream keeps its position",
    "every": "trigger interval, such as '10 minutes'; without it, load what waits and stop",
    "feed": "Parquet table of feed rows",
    "landing": "folder in which feed files wait",
    "name": "name of the query",
    "names": "local JSON file that maps our table and column names to the database's, or 'classic'",
    "output": "folder to write to",
    "properties": "local JSON file with the login and other JDBC options",
    "rows": "number of rows",
    "seed": "seed of the draws",
    "snapshot": "folder with one Parquet table per name",
    "source": "Parquet table of deliveries or of requests, or an http(s) address",
    "strict": "fail at the first file with a faulty row instead of quarantining the row",
    "target": "JDBC address of the database that holds the star",
    "url": "JDBC address of the database",
    "warehouse": "folder of the warehouse",
}


def command(name: str) -> Callable[[Callable], Callable]:
    return lambda handler: COMMANDS.setdefault(name, handler)


@command("create")
def _create(spark: SparkSession, warehouse: Warehouse, snapshot: str | None = None):
    """Create any missing tables and optionally import a snapshot."""
    warehouse.create_tables()
    if snapshot:
        upkeep.import_snapshot(Snapshot(spark, snapshot), warehouse)
    return upkeep.get_table_stats(warehouse)


@command("fetch")
def _fetch(spark: SparkSession, source: str, landing: str, warehouse: Warehouse):
    """Download source files to the landing folder. Exits with an error if a download failed."""
    result = fetch(_load_deliveries(spark, source), landing, warehouse)
    _print_result(result)
    if error_message := result.complaint():
        raise SystemExit(error_message)


@command("ingest")
def _ingest(landing: str, archive: str, warehouse: Warehouse, strict: bool = False):
    """Load pending files into the normalized store and archive them."""
    return ingest_folder(landing, archive, warehouse, strict)


@command("ingest-rows")
def _ingest_rows(
    spark: SparkSession, feed: str, warehouse: Warehouse, strict: bool = False
):
    """Load a table of feed rows into the normalized store."""
    return ingest_rows(spark.read.parquet(feed), warehouse, strict)


@command("transfer")
def _transfer(warehouse: Warehouse):
    """Load pending sales into the star schema."""
    return transfer(warehouse)


@command("nightly")
def _nightly(
    spark: SparkSession,
    source: str,
    landing: str,
    archive: str,
    warehouse: Warehouse,
    strict: bool = False,
):
    """Fetch, ingest and transfer. Exits with an error afterwards if a download failed."""
    try:
        return run_nightly(
            _load_deliveries(spark, source), landing, archive, warehouse, strict
        )
    except DownloadsFailedError as error:
        _print_result(error.night)
        raise SystemExit(str(error)) from error


@command("backfill")
def _backfill(spark: SparkSession, feed: str, warehouse: Warehouse):
    """Ingest and transfer a table of feed rows, one nightly batch at a time."""
    return backfill(spark.read.parquet(feed), warehouse)


@command("watch")
def _watch(
    landing: str, warehouse: Warehouse, checkpoint: str, every: str | None = None
):
    """Stream files from the landing folder into the normalized store."""
    stream_landing_folder(landing, warehouse, checkpoint, every).awaitTermination()


@command("follow")
def _follow(warehouse: Warehouse, checkpoint: str, every: str | None = None):
    """Stream new sales from the normalized store into the star schema."""
    stream_committed_sales(warehouse, checkpoint, every).awaitTermination()


@command("check")
def _check(warehouse: Warehouse, output: str):
    """Run data quality checks on the warehouse tables and the load log."""
    return check_warehouse(warehouse, output)


@command("repair-flags")
def _repair_flags(warehouse: Warehouse):
    """Reconcile the transfer flags with the fact table."""
    upkeep.repair_flags(warehouse)


@command("rebuild-star")
def _rebuild_star(warehouse: Warehouse):
    """Rebuild the star schema from the normalized store."""
    upkeep.rebuild_star(warehouse)


@command("compact")
def _compact(warehouse: Warehouse):
    """Deduplicate customer classes and compact the small files left by incremental loads."""
    upkeep.deduplicate_customers(warehouse)
    return warehouse.compact(most_small_writes=3)


@command("unused-folders")
def _unused_folders(warehouse: Warehouse):
    """List folders that no table references any more. Run only while no job is writing."""
    return "\n".join(
        uri
        for name in schemas.TABLE_SCHEMAS
        for uri in warehouse[name].unused_folders()
    )


@command("dashboard")
def _dashboard(warehouse: Warehouse, output: str):
    """Publish the dashboard datasets and the denormalized sales mart."""
    star = warehouse.dds.read()
    return refresh_dashboard(*star, output) | {
        "mart": publish_mart(*star, f"{output}/mart")
    }


@command("explore")
def _explore(spark: SparkSession, feed: str, output: str):
    """Run exploratory analysis on a table of feed rows."""
    return explore(spark.read.parquet(feed), output)


@command("explore-files")
def _explore_files(spark: SparkSession, landing: str, output: str):
    """Run exploratory analysis on the CSV files in a folder."""
    with Scratch(spark) as scratch:
        records = FeedFiles.waiting_in(LandingFolder(spark, landing), scratch).records()
        return explore(records, output)


@command("export-csv")
def _export_csv(warehouse: Warehouse, output: str):
    """Export the stored sales as CSV feed files."""
    return write_feed_csv(with_dimension_values(*warehouse.nds.read(), "inner"), output)


@command("import-nds")
def _import_nds(
    warehouse: Warehouse,
    url: str,
    properties: str | None = None,
    names: str | None = None,
):
    """Overwrite the normalized store with the one in a database."""
    exchange.import_nds(
        _open_database(warehouse.spark, url, properties, names), warehouse
    )


@command("export-star")
def _export_star(warehouse: Warehouse, url: str, properties: str | None = None):
    """Export the dimension members and facts that are missing from a database."""
    facts, members = warehouse.dds.read()
    return exchange.export_star(
        stack_members(members), facts, _open_database(warehouse.spark, url, properties)
    )


@command("transfer-databases")
def _transfer_databases(
    spark: SparkSession,
    url: str,
    target: str,
    properties: str | None = None,
    names: str = "classic",
):
    """Load pending sales from one database's normalized store into another's star schema."""
    return transfer_between(
        *(
            _open_database(spark, jdbc_url, properties, names)
            for jdbc_url in (url, target)
        )
    )


@command("generate")
def _generate(spark: SparkSession, rows: int, output: str, seed: int = 0):
    """Write a table of synthetic feed rows for load testing."""
    generate_feed(spark, rows, seed).write.parquet(output)


@command("query")
def _query(spark: SparkSession, name: str, snapshot: str, output: str | None = None):
    """Run a predefined query on a snapshot and preview the result or write it as Parquet."""
    result = get_all_queries()[name](spark, snapshot)
    return result.write.parquet(output) if output else result


@command("queries")
def _queries():
    """List the predefined queries."""
    return {name: inspect.getdoc(query) for name, query in get_all_queries().items()}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(get_session(), options["warehouse"])
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = get_session()
    _print_result(handler(**options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name != "spark":
                help_text = _OPTION_HELP[parameter.name]
                subparser.add_argument(
                    f"--{parameter.name}",
                    help=help_text,
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    return {
        "type": int if parameter.annotation is int else str,
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
        "choices": list(get_all_queries()) if parameter.name == "name" else None,
        "metavar": parameter.name.upper(),
    }


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, dict):
        for name, value in result.items():
            print(f"{name}: {value}")
    elif result is not None:
        print(result)


def _load_deliveries(spark: SparkSession, source: str) -> DataFrame:
    if source.startswith(("http://", "https://")):
        request = (
            1,
            f"feed_{utc_now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}.csv",
            source,
        )
        source_df = create_local_df(
            spark, [request], "delivery_id bigint, file_name string, url string"
        )
    else:
        source_df = spark.read.parquet(source)
    return (
        source_df
        if "body" in source_df.columns
        else request_deliveries(source_df, Scratch(spark))
    )


def _open_database(
    spark: SparkSession, url: str, properties: str | None, names: str | None = None
) -> Database:
    mapping = exchange.CLASSIC_NAMES if names == "classic" else _read_json(names)
    return Database(spark, url, _read_json(properties), names=mapping)


def _read_json(path: str | None) -> dict:
    return json.loads(Path(path).read_text()) if path else {}
