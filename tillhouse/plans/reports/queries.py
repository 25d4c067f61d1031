"""Report on stored sales and publish them for downstream consumers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import dashboard
from tillhouse.jobs.totals import daily_branch_summary
from tillhouse.model import (
    BRANCH,
    CITY,
    CUSTOMER,
    DATE,
    PAYMENT,
    PRODUCT_LINE,
    TIME,
    Dimension,
)
from tillhouse.operators.members import with_dimension_values
from tillhouse.sources.feed_csv import read_feed_csv, write_feed_csv
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot


def export_sales_as_feed_csv(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Export the stored sales as feed CSV files and read them back as raw strings."""
    snapshot = Snapshot(spark, snapshot_folder)
    sales_df = with_dimension_values(
        snapshot.spread("nds_sales"), snapshot.lookups(), "inner"
    )
    return read_feed_csv(write_feed_csv(sales_df, Scratch(spark).folder("export")))


def publish_sales_mart(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Publish the star schema as one denormalized table, partitioned by month."""
    snapshot = Snapshot(spark, snapshot_folder)
    folder = Scratch(spark).folder("mart")
    return dashboard.publish_mart(
        snapshot["fact_sales"], snapshot.dimensions(), folder
    ).read()


def upsert_daily_branch_summary(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Summarize transferred sales, upsert untransferred sales twice and return the summary."""
    snapshot = Snapshot(spark, snapshot_folder)
    sales_df = with_dimension_values(snapshot["nds_sales"], snapshot.lookups(BRANCH))
    summary = daily_branch_summary(spark, Scratch(spark).folder("summary"))
    summary.merge(sales_df.filter("is_transferred"), increment="flagged")
    for _ in range(2):
        summary.merge(sales_df.filter("NOT is_transferred"), increment="unflagged")
    return summary.effect_of("unflagged")


def refresh_sales_dashboard(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Recompute and publish the dashboard datasets; return each one's columns and row count."""
    snapshot = Snapshot(spark, snapshot_folder)
    folder = Scratch(spark).folder("dashboard")
    tables = dashboard.refresh_dashboard(
        snapshot["fact_sales"], snapshot.dimensions(), folder
    )
    summary_dfs = (
        table.read().selectExpr(
            f"'{name}' AS data_set",
            f"'{','.join(table.columns)}' AS columns",
            "count(*) AS row_count",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, summary_dfs)
