"""Enforce unique keys and generate surrogate keys without a database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

# Numbers rows before staging so that `filter_by_row_numbers` can select them later.
ROW_NUMBER_EXPR = "monotonically_increasing_id() AS row_no"


def get_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Uses an aggregation, so each task shuffles only one row per key regardless of skew.
    """
    value_columns = [
        column for column in df.columns if column not in (*key_columns, *order_by)
    ]
    first_row = F.expr(
        f"min(struct({', '.join([*order_by, *value_columns])})) AS first"
    )
    return df.groupBy(*key_columns).agg(first_row).selectExpr(*key_columns, "first.*")


def filter_by_row_numbers(
    df: DataFrame, selected_df: DataFrame, row_number_column: str = "row_no"
) -> DataFrame:
    """Keep rows whose row number is in `selected_df`, without reordering or shuffling `df`.

    The selected row numbers are broadcast as a bitmap of 64-bit words, so they should be dense.
    """
    word_expr = f"shiftright({row_number_column}, 6) AS word"
    bit_expr = f"shiftleft(1L, int({row_number_column} & 63))"
    bitmap_df = selected_df.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS mask")
    )
    joined_df = df.selectExpr("*", word_expr).join(F.broadcast(bitmap_df), "word")
    return joined_df.filter(f"mask & {bit_expr} != 0").drop("word", "mask")


def with_surrogate_keys(
    df: DataFrame, id_column: str, key_columns: Sequence[str], above: int
) -> DataFrame:
    """Assign distinct ids greater than `above` to rows that are unique on `key_columns`.

    With n shuffle partitions, partition i takes every nth id starting at offset i, in key order;
    any additional partitions do the same in much higher ranges. This leaves gaps, but needs no
    count or shuffle, preserves parallelism, and is deterministic across task retries.
    `key_columns` may be empty if the row order is already deterministic.
    """
    stride = get_shuffle_partitions(df.sparkSession)
    max_partition_rows = 2**33
    row_index = f"monotonically_increasing_id() % {max_partition_rows}"
    stride_index = (
        f"spark_partition_id() DIV {stride} * {max_partition_rows} + {row_index}"
    )
    id_expr = (
        f"{above + 1}L + spark_partition_id() % {stride} + {stride} * ({stride_index})"
    )
    sorted_df = df.sortWithinPartitions(*key_columns) if key_columns else df
    return sorted_df.withColumn(id_column, F.expr(id_expr))
