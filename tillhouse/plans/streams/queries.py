"""Replay a snapshot table through a streaming query and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.fetch import land
from tillhouse.jobs.ingest import build_file_report
from tillhouse.jobs.totals import hourly_branch_revenue
from tillhouse.model import ARRIVAL_ORDER, BRANCH, FIELDS
from tillhouse.plans.sandbox import DDS, NDS, create_sandbox
from tillhouse.sources.landing import is_loadable_sql
from tillhouse.sources.publication import open_publication
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.replay import (
    NUM_WAVES,
    replay,
    assign_waves_by_key,
    assign_waves_by_file,
)


def stream_csv_folder_to_nds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Stream files from the landing folder into the NDS as they arrive; return one row per file."""
    snapshot = Snapshot(spark, snapshot_folder)
    scratch = Scratch(spark)
    warehouse = create_sandbox(snapshot, *NDS)
    landing = scratch.folder("landing")
    checkpoint = scratch.folder("checkpoint")
    loadable_expr = f"http_status < 400 AND {is_loadable_sql('file_name')}"
    deliveries_df = assign_waves_by_file(
        snapshot["feed_files"], scratch, counting=loadable_expr
    )
    for wave in range(NUM_WAVES):
        land(deliveries_df.filter(F.col("wave") == wave), landing)
        loads.drain_landing_folder(landing, warehouse, checkpoint)
    return build_file_report(warehouse).drop("rows_offered")


def stream_feed_to_warehouse(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Stream the feed into an empty warehouse and return the facts, one per invoice."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot)
    with Scratch(spark) as scratch:
        waves_df = assign_waves_by_file(snapshot.feed(), scratch)
        replay(waves_df, partial(loads.stream_feed, warehouse=warehouse), scratch)
    return warehouse.dds.named_sales().select("sale_id", *FIELDS)


def stream_transfer_to_dds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Stream the NDS sales into the star schema and return the inserted facts."""
    snapshot = Snapshot(spark, snapshot_folder)
    warehouse = create_sandbox(snapshot, *NDS, *DDS)
    waves_df = assign_waves_by_key(snapshot["nds_sales"], "sale_id")
    with Scratch(spark) as scratch:
        replay(waves_df, partial(loads.stream_transfer, warehouse=warehouse), scratch)
    return (
        warehouse.dds.named_sales()
        .filter("load_id IS NOT NULL")
        .select("sale_id", *FIELDS)
    )


def stream_sales_counts(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Maintain running sales counts per branch, city and product line from the feed stream."""
    folder = Scratch(spark).folder("counts")
    waves_df = assign_waves_by_key(
        Snapshot(spark, snapshot_folder).feed(), *ARRIVAL_ORDER
    )
    with Scratch(spark) as scratch:
        replay(waves_df, partial(monitors.stream_counts, folder=folder), scratch)
    return open_publication(spark, folder).read()


def stream_hourly_branch_revenue(
    spark: SparkSession, snapshot_folder: str
) -> DataFrame:
    """Maintain hourly revenue per branch from a sales stream, including arbitrarily late data."""
    snapshot = Snapshot(spark, snapshot_folder)
    revenue = hourly_branch_revenue(spark, Scratch(spark).folder("hours"))
    stream_fn = partial(
        monitors.stream_totals, lookups=snapshot.lookups(BRANCH), totals=revenue
    )
    with Scratch(spark) as scratch:
        replay(
            assign_waves_by_key(snapshot["nds_sales"], "sale_id"), stream_fn, scratch
        )
    return revenue.read()


def stream_open_load_runs(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Stream the load status events and return the runs that are still in progress."""
    folder = Scratch(spark).folder("open-runs")
    waves_df = assign_waves_by_key(
        Snapshot(spark, snapshot_folder)["load_status"], "load_status_id"
    )
    with Scratch(spark) as scratch:
        replay(waves_df, partial(monitors.stream_open_runs, folder=folder), scratch)
    return monitors.open_runs(spark, folder).read()
