"""Temporary staging tables in the shared folder configured by `spark.checkpoint.dir`.

A staged table truncates lineage, survives executor loss, supports column pruning, and has a known
size, so Spark only broadcasts it when it is actually small.
"""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import is_local
from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Scratch:
    """A temporary staging folder under the shared folder.

    As a context manager, it is deleted when the block exits. Otherwise it is kept until the
    process exits, so lazily evaluated DataFrames can still read from it. Set `dense` for stronger
    compression (zstd), which suits full sales records.
    """

    def __init__(self, spark: SparkSession, dense: bool = False):
        self.spark = spark
        self._options = _ZSTD_OPTIONS if dense else {}
        self._root = f"{_get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"
        atexit.register(self._remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def folder(self, prefix: str) -> str:
        """Return a unique subfolder URI."""
        return f"{self._root}/{prefix}-{uuid.uuid4().hex[:12]}"

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        folder = self.folder("stage")
        # Dictionary encoding would double the write cost for data that is read only a few times.
        writer = rows.write.option("parquet.enable.dictionary", False).options(
            **self._options
        )
        writer.parquet(folder, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(files.escape_glob(folder))

    def stage_measured(
        self, rows: DataFrame, partition_by: str | None = None, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Stage the rows and evaluate SQL aggregates over them in the same pass."""
        observation = Observation()
        metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        staged_df = self.stage(rows.observe(observation, *metric_exprs), partition_by)
        return staged_df, observation.get

    def stage_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Stage the rows and count them in the same pass."""
        staged_df, metrics = self.stage_measured(rows, size="count(*)")
        return staged_df, metrics["size"]

    def _remove(self) -> None:
        filesystem, path = files.resolve_filesystem(self._root)
        if files.exists(filesystem, path):
            filesystem.delete_dir(path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return files.qualify_path(spark, folder or f"file:{tempfile.gettempdir()}")
