"""Create small DataFrames from column definitions or Python values."""

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names and types to a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a typed DataFrame that the optimizer recognizes as empty."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_local_df(
    spark: SparkSession, rows: Collection[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(records, schema), struct_type)


def to_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
