"""Run end-to-end loads in a sandbox warehouse and return the resulting data."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs import upkeep
from tillhouse.jobs.backfill import backfill, split_by_day
from tillhouse.jobs.fetch import fetch, land, get_latest_successful_deliveries
from tillhouse.jobs.ingest import (
    InvalidFeedFileError,
    build_file_report,
    ingest_folder,
    ingest_rows,
)
from tillhouse.jobs.nightly import DownloadsFailedError, NightlyResult, run_nightly
from tillhouse.model import BRANCH, DIMENSIONS, FIELDS
from tillhouse.plans.sandbox import AUDIT, DDS, NDS, create_sandbox, stop_after
from tillhouse.sources.landing import archive_name
from tillhouse.sources.rows import create_local_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import DIM_MEMBERS_SCHEMA, Snapshot
from tillhouse.warehouse import schemas


def fetch_feed_to_landing(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Fetch the feed; return each delivery's status, size, record count and whether it was kept."""
    snapshot = Snapshot(spark, snapshot_folder)
    result = fetch(
        snapshot["feed_files"],
        Scratch(spark).folder("landing"),
        create_sandbox(snapshot),
    )
    return result.outcomes.drop("load_id", "error_message")


def ingest_csv_files_to_nds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Land, ingest and archive the feed files, and return the inserted sales."""
    snapshot = Snapshot(spark, snapshot_folder)
    scratch = Scratch(spark)
    warehouse = create_sandbox(snapshot, *NDS)
    landing = land(snapshot["feed_files"], scratch.folder("landing"))
    run = ingest_folder(landing.uri, scratch.folder("archive"), warehouse)
    inserted_df = warehouse.nds.named_sales().filter(F.col("load_id") == run.load_id)
    return inserted_df.select("sale_id", *FIELDS, "is_transferred")


def ingest_feed_rows_to_nds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Merge the feed rows into the normalized data store (NDS) and return all its sales."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot, *NDS)
    run = ingest_rows(snapshot.feed(), warehouse)
    return warehouse.nds.named_sales().selectExpr(
        "sale_id", *FIELDS, "is_transferred", f"load_id <=> {run.load_id} AS is_new"
    )


def nightly_etl_end_to_end(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Fetch, ingest and transfer; return the new facts with their origin, 'feed' or 'backlog'."""
    snapshot = Snapshot(spark, snapshot_folder)
    scratch = Scratch(spark)
    warehouse = create_sandbox(snapshot, *NDS, *DDS)
    result, _ = _run_nightly_job(
        snapshot["feed_files"],
        scratch.folder("landing"),
        scratch.folder("archive"),
        warehouse,
    )
    ingested_df = warehouse.nds.sales.read().filter(
        F.col("load_id") == result.ingest.load_id
    )
    return (
        warehouse.dds.named_sales()
        .filter(F.col("load_id") == result.transfer.load_id)
        .join(
            ingested_df.selectExpr("invoice_id", "'feed' AS origin"),
            "invoice_id",
            "left",
        )
        .selectExpr("sale_id", *FIELDS, "coalesce(origin, 'backlog') AS origin")
    )


def alert_failed_downloads(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Run the nightly job for each delivery date and report each run's outcome and alert count."""
    snapshot = Snapshot(spark, snapshot_folder)
    scratch = Scratch(spark)
    job_args = (
        scratch.folder("landing"),
        scratch.folder("archive"),
        create_sandbox(snapshot),
    )
    report_rows = []
    for day, deliveries_df in split_by_day(
        snapshot["feed_files"], "fetched_at", scratch
    ):
        alerts = []
        result, outcome = _run_nightly_job(
            deliveries_df, *job_args, on_failure=alerts.append
        )
        stats = (
            result.fetch.requests,
            result.fetch.failed_deliveries,
            result.fetch.first_failed_id,
        )
        report_rows.append(
            (day, *stats, outcome, len(alerts), result.transfer.facts_inserted)
        )
    schema = """run_date date, request_count bigint, failed_count bigint, first_failed_id bigint,
        outcome string, alert_count int, facts_inserted bigint"""
    return create_local_df(spark, report_rows, schema)


def create_warehouse_tables(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Create and populate the 16 tables, then rerun creation; return row counts and max IDs."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot)
    upkeep.import_snapshot(snapshot, warehouse)
    warehouse.create_tables()
    return upkeep.get_table_stats(warehouse)


def ingest_stop_at_bad_file(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Ingest in strict mode and return each file's status: 'loaded', 'failed' or 'waiting'."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot, *NDS)
    bad_line = F.lit(None)
    try:
        ingest_rows(snapshot.feed(), warehouse, strict=True)
    except InvalidFeedFileError as exc:
        bad_line = F.when(F.col("file_name") == exc.file_name, exc.line_no)
    return (
        snapshot["feed_rows"]
        .select("file_name")
        .distinct()
        .withColumn("bad_line", bad_line.cast("bigint"))
        .join(build_file_report(warehouse), "file_name", "left")
        .selectExpr(
            "file_name",
            "nvl2(record_count, 'loaded', nvl2(bad_line, 'failed', 'waiting')) AS status",
            "coalesce(rows_offered, 0) AS rows_offered",
            "coalesce(sales_inserted, 0) AS sales_inserted",
            "bad_line",
        )
    )


def ingest_restart_after_stop(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Interrupt an ingest twice, run it to completion and return NDS control totals per branch."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot, *NDS)
    run_ingest = partial(ingest_rows, snapshot.feed(), warehouse)
    stop_after("lookups", run_ingest)
    stop_after("sales", run_ingest)
    run_ingest()
    return (
        warehouse.nds.narrowed_to(BRANCH)
        .named_sales()
        .groupBy("branch")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("invoice_id").alias("invoice_count"),
            F.count_distinct("sale_id").alias("id_count"),
            F.count("load_id").alias("new_count"),
            F.sum("total").alias("total_sum"),
        )
    )


def ingest_new_files_and_archive(
    spark: SparkSession, snapshot_folder: str
) -> DataFrame:
    """Land, ingest and archive the feed files in daily batches; return one row per loaded file."""
    snapshot = Snapshot(spark, snapshot_folder)
    scratch = Scratch(spark)
    warehouse = create_sandbox(snapshot)
    deliveries_df = snapshot["feed_files"]
    landing = scratch.folder("landing")
    archive = scratch.folder("archive")
    runs = []
    for day, batch_df in split_by_day(deliveries_df, "fetched_at", scratch):
        land(batch_df, landing)
        runs.append((ingest_folder(landing, archive, warehouse).load_id, day))
    landed_df = get_latest_successful_deliveries(
        deliveries_df.selectExpr("*", "date(fetched_at) AS run_date"), "run_date"
    )
    return (
        build_file_report(warehouse, per_run=True)
        .join(create_local_df(spark, runs, "load_id bigint, run_date date"), "load_id")
        .join(landed_df, ["run_date", "file_name"])
        .selectExpr(
            *landed_df.columns,
            f"{archive_name('file_name')} AS archive_name",
            "record_count",
            "sales_inserted",
        )
    )


def backfill_nightly_loads(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Backfill the feed one day at a time and report what each nightly load inserted."""
    snapshot = Snapshot(spark, snapshot_folder)
    return backfill(snapshot.feed(), create_sandbox(snapshot, *NDS, *DDS))


def rebuild_star_from_nds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Rebuild the star schema from the NDS and return its facts, with contiguous surrogate keys."""
    warehouse = create_sandbox(Snapshot(spark, snapshot_folder), *NDS)
    upkeep.rebuild_star(warehouse)
    return warehouse.dds.sales.read().select(*schemas.FACT_SCHEMA)


def _run_nightly_job(*args, **kwargs) -> tuple[NightlyResult, str]:
    """Run the nightly job as a scheduler would; return its result and 'success' or 'failed'."""
    try:
        return run_nightly(*args, **kwargs), "success"
    except DownloadsFailedError as exc:
        return exc.night, "failed"
