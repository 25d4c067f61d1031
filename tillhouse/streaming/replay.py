"""Replay a stored table as a stream in several batches (waves), for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ordering import number_rows
from tillhouse.sources import files
from tillhouse.sources.scratch import Scratch
from tillhouse.streaming.runner import watch_parquet

NUM_WAVES = 3


def assign_waves_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add a `wave` column by hashing the key columns, independent of event-time order."""
    return df.withColumn("wave", F.pmod(F.hash(*key_columns), NUM_WAVES))


def assign_waves_by_file(
    df: DataFrame, scratch: Scratch, counting: str = "true"
) -> DataFrame:
    """Add a `wave` column by splitting `file_name` into ascending ranges.

    Files with rows matching the `counting` predicate are spread roughly evenly across the waves.
    """
    files_df = df.filter(counting).select("file_name").distinct()
    numbered_df = number_rows(files_df, "place", ["file_name"], scratch, start=0)
    file_count = numbered_df.count()
    offsets = [file_count * wave // NUM_WAVES for wave in range(1, NUM_WAVES)]
    boundaries = [
        row.file_name
        for row in numbered_df.filter(F.col("place").isin(offsets)).collect()
    ]
    boundary_flags = (
        (F.col("file_name") >= boundary).cast("int") for boundary in boundaries
    )
    return df.withColumn("wave", sum(boundary_flags, F.lit(0)))


def replay(
    waves_df: DataFrame, start_query: Callable[..., StreamingQuery], scratch: Scratch
) -> None:
    """Move each wave into a streaming source folder in turn and process it to completion.

    `start_query(stream, checkpoint=...)` starts the query. It stops after every wave, so each later
    wave restarts from the checkpoint.
    """
    staging_folder, source_folder, checkpoint = map(
        scratch.folder, ("held", "watched", "checkpoint")
    )
    waves_df.write.partitionBy("wave").parquet(staging_folder, compression="zstd")
    fs, source_path = files.resolve_filesystem(source_folder)
    fs.create_dir(source_path)
    stream = watch_parquet(
        scratch.spark, source_folder, dict(waves_df.drop("wave").dtypes)
    )
    for wave in range(NUM_WAVES):
        for entry in files.list_folder(f"{staging_folder}/wave={wave}"):
            files.move(fs, entry.path, f"{source_path}/{wave}/{entry.base_name}")
        start_query(stream, checkpoint=checkpoint).awaitTermination()
