"""Value counts, label encoding and decoding for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import CATEGORIES
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import Scratch


def count_sales(sales_df: DataFrame, field: str) -> DataFrame:
    """Count the rows for each distinct value of `field`."""
    return sales_df.groupBy(field).agg(F.count("*").alias("sale_count"))


def build_dictionaries(
    sales_df: DataFrame, scratch: Scratch, fields: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return one row per `field_name` and `category`, with its `code` and `row_count`.

    Codes start at 0 for each field and follow code point order. The dictionaries are kept in a
    DataFrame, so there is no limit on a field's cardinality.
    """
    counts_df = (
        sales_df.unpivot([], list(fields), "field_name", "category")
        .groupBy("field_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    indexed_df = number_rows(
        counts_df, "code", ["category"], scratch, start=0, within="field_name"
    )
    return indexed_df.selectExpr(
        "field_name", "category", "int(code) AS code", "row_count"
    )


def encode(
    sales_df: DataFrame, dictionaries_df: DataFrame, fields: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Replace each field with `<field>_code`, which is null for values not in its dictionary."""
    for field in fields:
        sales_df = sales_df.join(
            _get_field_dictionary(dictionaries_df, field), field, "left"
        )
    return sales_df.drop(*fields)


def decode(
    encoded_df: DataFrame,
    dictionaries_df: DataFrame,
    fields: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Replace each `<field>_code` column with its category value, reversing `encode`."""
    for field in fields:
        encoded_df = encoded_df.join(
            _get_field_dictionary(dictionaries_df, field), f"{field}_code", "left"
        )
    return encoded_df.drop(*(f"{field}_code" for field in fields))


def _get_field_dictionary(dictionaries_df: DataFrame, field: str) -> DataFrame:
    entries_df = dictionaries_df.filter(f"field_name = '{field}'")
    return entries_df.selectExpr(f"category AS {field}", f"code AS {field}_code")
