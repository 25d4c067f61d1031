"""Streaming warehouse loads. Each micro-batch runs the same audited steps as a nightly load.

Invoices are deduplicated against the store itself, so these queries are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.ingest import StagedBatch, ingest_rows
from tillhouse.jobs.transfer import pending_sales, transfer
from tillhouse.sources import files
from tillhouse.sources.feed_csv import FeedFiles
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import Scratch
from tillhouse.streaming.runner import (
    create_small_file_reader,
    start,
    create_heartbeat_stream,
)
from tillhouse.warehouse import Warehouse


def stream_landing_folder(
    landing_folder: str, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Stream new CSV files from the landing folder into the normalized store.

    Files are left in place and each file name is processed once. If a source reuses file names,
    use `ingest_folder` instead, which archives processed files.
    """
    landing = LandingFolder(warehouse.spark, landing_folder)
    files.make_folder(landing.uri)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            skipped_files = landing.overlooked(
                warehouse["loaded_files"].read(), scratch
            )
            if not skipped_files.count and lines_df.isEmpty():
                return
            with warehouse.run("ingest") as run:
                lines_df = lines_df.union(landing.hidden_lines(skipped_files))
                feed_files = FeedFiles.from_lines(
                    lines_df, skipped_files.names, scratch
                )
                StagedBatch(feed_files.records(), scratch, feed_files.names).load(
                    warehouse, run
                )
        warehouse.compact()

    # Spark's file source ignores empty and hidden files, so a heartbeat triggers batches for them.
    file_stream = landing.scan(create_small_file_reader(warehouse.spark))
    heartbeat = create_heartbeat_stream(warehouse.spark)
    return start(
        heartbeat.unionByName(file_stream, allowMissingColumns=True),
        process_batch,
        checkpoint,
        every,
    )


def drain_landing_folder(
    landing_folder: str, warehouse: Warehouse, checkpoint: str
) -> None:
    """Run `stream_landing_folder` until all available files are processed."""
    stream_landing_folder(landing_folder, warehouse, checkpoint).awaitTermination()


def stream_feed(
    feed: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest and then transfer each micro-batch of feed rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_rows(batch_df, warehouse)
        transfer(warehouse)
        warehouse.compact()

    return start(feed, process_batch, checkpoint, every)


def stream_transfer(
    sales: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Transfer the pending sales in each micro-batch streamed from the normalized store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        transfer(warehouse, batch_df)
        warehouse.compact()

    return start(sales, process_batch, checkpoint, every)


def stream_committed_sales(
    warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Transfer sales as other jobs commit them to the warehouse's normalized store.

    The transfer flags act as the stream's offset: each trigger processes committed, unflagged sales.
    No Spark job is started if the store is unchanged, and empty runs are never logged.
    """
    nds, processed_states = warehouse.nds, None

    def process_batch(_: DataFrame, batch_id: int) -> None:
        nonlocal processed_states
        states = [table.state() for table in (nds.sales, *nds.member_tables.values())]
        if (
            states != processed_states
            and not pending_sales(nds.sales.unflagged(), nds.members()).isEmpty()
        ):
            transfer(warehouse)
            warehouse.compact()
        processed_states = states

    return start(
        create_heartbeat_stream(warehouse.spark), process_batch, checkpoint, every
    )
