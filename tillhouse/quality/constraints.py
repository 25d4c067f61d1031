"""Check integrity constraints that a database would enforce but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import DIMENSIONS, LOOKUPS, MEASURES, MAX_TEXT_LENGTHS, Dimension

_MAX_WEEKDAY_LENGTH = 10


@dataclass(frozen=True)
class TableConstraints:
    """A table and its constraints. The first column is the primary key (non-null and unique).

    `parents` maps each foreign key to its parent table, which has a unique column of the same name.
    """

    name: str
    rows: DataFrame
    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, DataFrame] = field(default_factory=dict)


def build_warehouse_constraints(
    tables: Mapping[str, DataFrame],
) -> list[TableConstraints]:
    """Build the constraints for all 16 tables, given their DataFrames keyed by table name."""

    def build_dimension_constraints(
        prefix: str, dimension: Dimension
    ) -> TableConstraints:
        name = f"{prefix}_{dimension.name}"
        _, *columns = tables[name].columns
        max_lengths = dict(
            zip(
                dimension.columns,
                map(MAX_TEXT_LENGTHS.get, dimension.fields),
                strict=True,
            )
        )
        max_lengths["day_of_week"] = _MAX_WEEKDAY_LENGTH
        return TableConstraints(
            name,
            tables[name],
            required=columns,
            unique=() if name == "nds_customer" else dimension.columns,
            limits={
                column: max_lengths[column]
                for column in columns
                if max_lengths.get(column)
            },
        )

    def build_sales_constraints(
        name: str, prefix: str, parents: Sequence[Dimension], *required: str
    ) -> TableConstraints:
        return TableConstraints(
            name,
            tables[name],
            required=("invoice_id", *MEASURES, *required),
            unique=("invoice_id",),
            limits={"invoice_id": MAX_TEXT_LENGTHS["invoice_id"]},
            parents={
                parent.key: tables[f"{prefix}_{parent.name}"] for parent in parents
            },
        )

    return [
        build_sales_constraints("nds_sales", "nds", LOOKUPS, "sale_date", "sale_time"),
        *(build_dimension_constraints("nds", lookup) for lookup in LOOKUPS),
        build_sales_constraints("fact_sales", "dim", DIMENSIONS),
        *(build_dimension_constraints("dim", dimension) for dimension in DIMENSIONS),
        TableConstraints(
            "load_history",
            tables["load_history"],
            required=("dag_id", "task_id", "start_time", "status"),
            limits={"dag_id": 255, "task_id": 255, "status": 50},
        ),
        TableConstraints(
            "load_status",
            tables["load_status"],
            required=("status_time", "status"),
            limits={"status": 50},
            parents={"load_id": tables["load_history"]},
        ),
    ]


def count_column_violations(tables: Sequence[TableConstraints]) -> DataFrame:
    """Count the rows that violate each 'not_null', 'max_length' and 'unique' constraint.

    For a unique key, every row after the first with the same value counts as a violation.
    """

    def count_row_violations(table: TableConstraints) -> DataFrame:
        checks = [
            ("not_null", c, f"{c} IS NULL")
            for c in (table.rows.columns[0], *table.required)
        ]
        checks += [
            ("max_length", c, f"length(rtrim({c})) > {n}")
            for c, n in table.limits.items()
        ]
        stack_args = ", ".join(
            f"'{table.name}', '{rule}', '{column}', count_if({sql})"
            for rule, column, sql in checks
        )
        return table.rows.selectExpr(f"stack({len(checks)}, {stack_args})")

    def count_duplicate_keys(table: TableConstraints, key: Sequence[str]) -> DataFrame:
        columns = ",".join(key)
        duplicates_expr = f"count({columns}) - count(DISTINCT {columns})"
        return table.rows.selectExpr(
            f"'{table.name}'", "'unique'", f"'{columns}'", duplicates_expr
        )

    count_dfs = [count_row_violations(table) for table in tables]
    count_dfs += [
        count_duplicate_keys(t, key)
        for t in tables
        for key in (t.rows.columns[:1], t.unique)
        if key
    ]
    report_df = reduce(DataFrame.union, count_dfs).toDF(
        "table_name", "rule", "columns", "violations"
    )
    return report_df.selectExpr("*", "violations = 0 AS passed")


def orphans(tables: Sequence[TableConstraints]) -> DataFrame:
    """Return each non-null foreign key that has no parent row, with its table, row and column."""

    def find_table_orphans(table: TableConstraints) -> DataFrame:
        df = table.rows
        for key, parent_df in table.parents.items():
            df = df.join(parent_df.selectExpr(key, f"true AS has_{key}"), key, "left")
        stack_args = ", ".join(
            f"'{key}', nvl2(has_{key}, NULL, {key})" for key in table.parents
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.rows.columns[0]} AS row_id",
            f"stack({len(table.parents)}, {stack_args}) AS (column_name, key_value)",
        ).filter("key_value IS NOT NULL")

    return reduce(
        DataFrame.union,
        (find_table_orphans(table) for table in tables if table.parents),
    )


def summarize_foreign_keys(
    tables: Sequence[TableConstraints], orphans_df: DataFrame
) -> DataFrame:
    """Return row, null and orphan counts for each foreign key. Null keys are not violations."""

    def count_rows_and_nulls(table: TableConstraints) -> DataFrame:
        stack_args = ", ".join(
            f"'{table.name}', '{key}', count(*), count_if({key} IS NULL)"
            for key in table.parents
        )
        return table.rows.selectExpr(f"stack({len(table.parents)}, {stack_args})")

    join_keys = ["table_name", "column_name"]
    orphan_counts_df = orphans_df.groupBy(*join_keys).agg(
        F.count("*").alias("orphan_count"),
        F.count_distinct("key_value").alias("orphan_keys"),
    )
    return (
        reduce(
            DataFrame.union,
            (count_rows_and_nulls(table) for table in tables if table.parents),
        )
        .toDF(*join_keys, "row_count", "null_count")
        .join(orphan_counts_df, join_keys, "left")
        .fillna(0)
        .selectExpr("*", "orphan_count = 0 AS passed")
    )
