"""Check the NDS for internal consistency and reconcile it with the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.formulas import derived_measures
from tillhouse.functions.labels import differing_fields, concat_matching_names
from tillhouse.model import FIELDS
from tillhouse.operators.members import Members, with_dimension_values
from tillhouse.reports.sales import figures


def stranded_sales(sales_df: DataFrame, lookups: Members) -> DataFrame:
    """Return sales that can never be transferred, with the blocking columns in `blocked_by`."""
    blocking_conditions = {
        lookup.key: f"{lookup.fields[0]} IS NULL" for lookup in lookups
    }
    blocking_conditions["is_transferred"] = "is_transferred IS NULL"
    return (
        with_dimension_values(
            sales_df.filter("is_transferred IS NULL OR NOT is_transferred"), lookups
        )
        .filter(" OR ".join(blocking_conditions.values()))
        .selectExpr(
            "sale_id",
            "invoice_id",
            "sale_date",
            "total",
            f"{concat_matching_names(blocking_conditions)} AS blocked_by",
        )
    )


def invoice_issues(sales_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return each invoice's sale/fact discrepancies, comparing dimension values instead of IDs."""
    compare_cols = [field for field in FIELDS if field != "invoice_id"]
    values_expr = f"struct({', '.join(compare_cols)})"
    issue_conditions = {
        "fact_missing": "fact IS NULL AND is_transferred",
        "sale_missing": "sale IS NULL",
        "flag_not_set": "sale IS NOT NULL AND fact IS NOT NULL AND is_transferred IS NOT TRUE",
        "values_differ": "sale != fact",
    }
    diff_expr = differing_fields("sale", "fact", compare_cols)
    return (
        sales_df.selectExpr("invoice_id", "is_transferred", f"{values_expr} AS sale")
        .join(
            facts_df.selectExpr("invoice_id", f"{values_expr} AS fact"),
            "invoice_id",
            "full",
        )
        .filter(" OR ".join(issue_conditions.values()))
        .selectExpr(
            "*",
            f"explode(split({concat_matching_names(issue_conditions)}, ',')) AS issue",
        )
        .selectExpr(
            "invoice_id",
            "issue",
            f"if(issue = 'values_differ', {diff_expr}, NULL) AS changed_fields",
        )
    )


def compute_daily_control_totals(
    sales_df: DataFrame, facts_df: DataFrame, dates: Members
) -> DataFrame:
    """Compare daily count, revenue and income between transferred NDS sales and the fact table."""
    nds_df = sales_df.filter("is_transferred").selectExpr(
        "sale_date", "1L AS count", "total", "gross_income AS income", "'nds' AS side"
    )
    dds_df = figures(facts_df, dates).selectExpr(
        "sale_date", "sale_count", "total_sum", "income_sum", "'dds'"
    )
    metric_types = {
        "count": "bigint",
        "total": "decimal(20,2)",
        "income": "decimal(20,2)",
    }
    agg_exprs = (
        F.expr(
            f"CAST(sum(if(side = '{layer}', {name}, 0)) AS {sql_type}) AS {layer}_{name}"
        )
        for name, sql_type in metric_types.items()
        for layer in ("nds", "dds")
    )
    balanced_expr = " AND ".join(f"nds_{name} = dds_{name}" for name in metric_types)
    daily_totals_df = nds_df.union(dds_df).groupBy("sale_date").agg(*agg_exprs)
    return daily_totals_df.selectExpr("*", f"{balanced_expr} AS balanced")


def recompute_measures(sales_df: DataFrame) -> DataFrame:
    """Recompute each sale's measures from price and quantity; list the stored ones that differ."""
    formulas = derived_measures("unit_price", "quantity")
    mismatch_expr = concat_matching_names(
        {name: f"round(new_{name}, 2) != {name}" for name in formulas}
    )
    return sales_df.selectExpr(
        "*", *(f"{sql} AS new_{n}" for n, sql in formulas.items())
    ).selectExpr(
        "sale_id",
        *(f"new_{name} AS {name}" for name in formulas),
        f"{mismatch_expr} AS mismatches",
    )
