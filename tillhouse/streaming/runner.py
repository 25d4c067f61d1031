"""Helpers for creating streaming sources and starting queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.sources import files
from tillhouse.sources.rows import to_ddl


def watch_parquet(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a folder and its subfolders."""
    reader = spark.readStream.schema(to_ddl(columns))
    return reader.parquet(
        files.escape_glob(files.qualify_path(spark, folder)), recursiveFileLookup=True
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with no rows or columns that forces a micro-batch on every trigger."""
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_stream.filter("value < 0").select()


def create_small_file_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader tuned to list and read many small files per task.

    By default Spark runs a task per new file just to get its size, and assumes a 4 MB open cost
    when packing files into partitions. A source uses the config of the session that created it,
    so the reader gets a separate session and the caller's config is unchanged.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = spark.conf.getAll | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    reader_session = spark.newSession()
    for name, value in settings.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    return reader_session.readStream


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query with `every` as its trigger interval, such as '10 minutes'.

    Without an interval, the query processes all available data and stops. Restarting with the same
    `checkpoint` folder resumes after the last completed micro-batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )
