"""Read a snapshot: a folder of Parquet tables containing a warehouse and its pending feed.

Snapshots are the warehouse's read-only interchange format. They contain `nds_*`, `fact_sales`, the
star schema's dimensions stacked in `dim_members`, the audit log, the feed split into fields
(`feed_rows`), and the feed source's raw HTTP responses (`feed_files`).
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIMENSIONS, FIELDS, LOOKUPS, Dimension
from tillhouse.operators.members import Members, unstack_members
from tillhouse.sources import files
from tillhouse.sources.rows import to_ddl
from tillhouse.warehouse import schemas
from tillhouse.warehouse.layout import to_member_columns, to_storage_columns

FEED_ROWS_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "landed_at": "timestamp_ntz",
    **dict.fromkeys(FIELDS, "string"),
}

FEED_FILES_SCHEMA = {
    "delivery_id": "bigint",
    "file_name": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

DIM_MEMBERS_SCHEMA = {
    "member_id": "bigint",
    "dim_name": "string",
    "member_value": "string",
    "gender": "string",
}

TABLE_SCHEMAS = {
    "feed_rows": FEED_ROWS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    **schemas.LAYER_SCHEMAS["nds"],
    "nds_sales": schemas.SALE_SCHEMA,
    "fact_sales": schemas.FACT_SCHEMA,
    "dim_members": DIM_MEMBERS_SCHEMA,
    **schemas.LAYER_SCHEMAS["audit"],
}

# A Parquet file below this size may have a single row group, which can't be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


class Snapshot:
    """Reads the tables in a snapshot folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = files.qualify_path(spark, folder)

    def uri(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            files.escape_glob(self.uri(name))
        )

    def stored(self, name: str) -> DataFrame:
        """Read one of the 16 warehouse tables, adding any date or time dimension attributes."""
        for dimension in DIMENSIONS:
            if name == f"dim_{dimension.name}":
                return to_storage_columns(
                    dimension, self.dimensions(dimension)[dimension]
                )
        return self[name]

    def read_all(self) -> dict[str, DataFrame]:
        """Return all 16 warehouse tables, keyed by name."""
        return {
            name: self.stored(name)
            for layer in schemas.LAYER_SCHEMAS.values()
            for name in layer
        }

    def spread(self, name: str) -> DataFrame:
        """Read a table partitioned across all cores, for work that costs far more than the scan.

        Only a single small file is repartitioned; larger inputs already split well.
        """
        df = self[name]
        filesystem, path = files.resolve_filesystem(self.uri(name))
        size_bytes = filesystem.get_file_info(path).size
        num_partitions = self.spark.sparkContext.defaultParallelism
        if size_bytes is not None and size_bytes < _ROW_GROUP_BYTES:
            return df.repartition(num_partitions, *df.columns[:2])
        return df

    def feed(self) -> DataFrame:
        """Read the pending feed rows, partitioned for parsing."""
        return self.spread("feed_rows")

    def lookups(self, *selected: Dimension) -> Members:
        """Read the selected lookup tables from the normalized data store (all by default)."""
        return {
            d: to_member_columns(d, self[f"nds_{d.name}"]) for d in selected or LOOKUPS
        }

    def dimensions(self, *selected: Dimension) -> Members:
        """Read the selected star schema dimensions (all by default)."""
        return unstack_members(self["dim_members"], selected or DIMENSIONS)
