"""Map between a sale's natural keys and the surrogate keys of its lookup or dimension tables.

`Members` holds one table per dimension, with its surrogate key and its fields under their sale
field names. The *stacked* form unions them into one table of (dim_name, member_value, gender,
member_id), so all dimensions can be processed in a single pass over a batch.

These joins use no broadcast hints. Spark broadcasts tables whose files are small, and otherwise
falls back to a shuffle join with adaptive skew handling.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FIELD_TYPES, Dimension
from tillhouse.operators.keys import with_surrogate_keys

Members = Mapping[Dimension, DataFrame]

MEMBER_COLUMNS = ("dim_name", "member_value", "gender")


def with_dimension_values(
    df: DataFrame, members: Members, how: str = "left"
) -> DataFrame:
    """Join each dimension's fields by key. An 'inner' join drops null or unmatched keys."""
    for dimension, dimension_df in members.items():
        df = df.join(dimension_df, dimension.key, how)
    return df


def with_dimension_keys(df: DataFrame, members: Members) -> DataFrame:
    """Look up each surrogate key, null if unmatched. Natural keys must be unique per dimension."""
    df = df.drop(*(dimension.key for dimension in members))
    for dimension, dimension_df in members.items():
        df = df.join(dimension_df, list(dimension.fields), "left")
    return df


def only(members: Members, *dimensions: Dimension) -> Members:
    return {dimension: members[dimension] for dimension in dimensions}


def stack_members(members: Members) -> DataFrame:
    member_dfs = (
        dimension_df.selectExpr(
            *_build_member_exprs(dimension), f"{dimension.key} AS member_id"
        )
        for dimension, dimension_df in members.items()
    )
    return reduce(DataFrame.union, member_dfs)


def unstack_members(stacked_df: DataFrame, dimensions: Iterable[Dimension]) -> Members:
    def select_dimension(dimension: Dimension) -> DataFrame:
        field, *other_fields = dimension.fields
        return stacked_df.filter(f"dim_name = '{dimension.name}'").selectExpr(
            f"member_id AS {dimension.key}",
            f"try_cast(member_value AS {FIELD_TYPES[field]}) AS {field}",
            *other_fields,
        )

    return {dimension: select_dimension(dimension) for dimension in dimensions}


def extract_members(sales: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Extract dimension members from `sales` in stacked form, without ids or deduplication."""
    member_structs = ", ".join(
        f"struct({', '.join(_build_member_exprs(dimension))})"
        for dimension in dimensions
    )
    return sales.selectExpr(f"inline(array({member_structs}))")


def deduplicate_members(stacked_df: DataFrame) -> DataFrame:
    """Deduplicate stacked members, keeping the lowest id for each."""
    return stacked_df.groupBy(*MEMBER_COLUMNS).agg(
        F.min("member_id").alias("member_id")
    )


def merge_members(existing: Members, sales: DataFrame, above: int) -> DataFrame:
    """Merge existing members with those in `sales`, stacked, deduplicated and flagged by `is_new`.

    New ids are greater than `above` and unique across all dimensions.
    """
    combined_df = stack_members(existing).unionByName(
        extract_members(sales, existing), allowMissingColumns=True
    )
    return with_surrogate_keys(
        deduplicate_members(combined_df), "fresh_id", MEMBER_COLUMNS, above
    ).selectExpr(
        *MEMBER_COLUMNS,
        "coalesce(member_id, fresh_id) AS member_id",
        "member_id IS NULL AS is_new",
    )


def _build_member_exprs(dimension: Dimension) -> list[str]:
    value, gender = (*dimension.fields, "NULL")[:2]
    return [
        f"'{dimension.name}' AS dim_name",
        f"string({value}) AS member_value",
        f"string({gender}) AS gender",
    ]
