"""Monitoring tables updated incrementally from the feed, the sales and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.explore import FREQUENCY_FIELDS
from tillhouse.jobs.totals import RunningTotals
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.operators.members import Members, with_dimension_values
from tillhouse.quality.load_log import aggregate_run_events
from tillhouse.sources.publication import is_published, publish
from tillhouse.sources.rows import create_empty_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import TableStore, Table
from tillhouse.streaming.runner import start

_OPEN_RUN_SCHEMA = {
    "load_id": "bigint",
    "last_status": "string",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "event_count": "bigint",
}


def stream_counts(
    feed: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish running counts of valid rows per branch, city and product line."""
    counts_df = (
        filter_valid_rows(feed)
        .unpivot("landed_at", list(FREQUENCY_FIELDS), "field_name", "category")
        .groupBy("field_name", "category")
        .agg(
            F.count("*").alias("sale_count"), F.max("landed_at").alias("last_landed_at")
        )
    )
    if not is_published(feed.sparkSession, folder):
        publish(create_empty_df(feed.sparkSession, dict(counts_df.dtypes)), folder)
    return start(
        counts_df,
        lambda batch_df, _: publish(batch_df, folder),
        checkpoint,
        every,
        "complete",
    )


def stream_totals(
    sales: DataFrame,
    lookups: Members,
    totals: RunningTotals,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of sales into `totals`, which must only be used with this checkpoint.

    The stored table is the only state, so sales may arrive arbitrarily late.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.merge(
            with_dimension_values(batch_df, lookups), increment=f"batch {batch_id}"
        )

    return start(sales, merge_batch, checkpoint, every)


def stream_open_runs(
    events: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep the `open_runs` table in `folder` up to date.

    The state store holds one small row per run, including finished runs, so a late-arriving event
    can't reopen one. Each micro-batch emits only the runs that it updated.
    """
    runs_df = aggregate_run_events(events.withColumn("message", F.lit(""))).selectExpr(
        "load_id",
        "last.status AS last_status",
        "start_time AS first_time",
        "last.status_time AS last_time",
        "event_count",
        "status = 'in_progress' AS is_open",
    )
    table = open_runs(events.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            updates_df = scratch.stage(batch_df)
            unchanged_df = table.read().join(updates_df, "load_id", "left_anti")
            table.replace(
                unchanged_df.union(updates_df.filter("is_open").drop("is_open"))
            )

    return start(runs_df, merge_batch, checkpoint, every, "update")


def open_runs(spark: SparkSession, folder: str) -> Table:
    """Return the table of in-progress runs, which each micro-batch updates incrementally."""
    return Table(TableStore(spark, folder), "open_runs", _OPEN_RUN_SCHEMA)
