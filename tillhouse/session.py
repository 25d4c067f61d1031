"""Create a SparkSession configured for the project's jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance settings that don't affect results. They mitigate skew, cache generated code across
# batches, keep streaming state off-heap, and reduce query planning overhead.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With isolation enabled, codegen sends a request to the driver for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session() -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit`."""
    spark = SparkSession.builder.appName("tillhouse").config(map=SETTINGS).getOrCreate()
    sc = spark.sparkContext
    if is_local(spark) and not sc.getConf().contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces or splits them."""
    config_keys = (
        "shuffle.partitions",
        "adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(int(spark.conf.get(f"spark.sql.{key}") or 1) for key in config_keys)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write up to `folders` output partitions without sorting."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(config_key)
    # Spark falls back to sorting as soon as a task reaches the limit.
    spark.conf.set(config_key, max(int(previous_value), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
