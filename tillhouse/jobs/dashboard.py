"""Publish the dashboard datasets. Readers see the previous version until a write completes."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.model import BRANCH, CITY, CUSTOMER, DATE, PAYMENT, PRODUCT_LINE, TIME
from tillhouse.operators.members import Members, only
from tillhouse.reports import sales
from tillhouse.sources.publication import Publication, publish, publish_all
from tillhouse.sources.scratch import Scratch

# Dashboard datasets, grouped by the grain of the aggregates they share.
DATA_SETS = {
    (BRANCH, DATE, PRODUCT_LINE): {
        "headline": sales.headline,
        "calendar_rollup": sales.calendar_rollup,
        "revenue_trend": sales.revenue_trend,
        "top_product_lines": sales.top_product_lines,
    },
    (BRANCH, DATE, TIME): {"traffic": sales.traffic},
    (CITY, CUSTOMER, PRODUCT_LINE, PAYMENT): {
        "cube": sales.cube,
        "product_mix": sales.product_mix,
    },
}


def refresh_dashboard(
    facts: DataFrame, dimensions: Members, folder: str
) -> dict[str, Publication]:
    """Recompute each dataset and publish it as a table of the same name under `folder`."""
    spark = facts.sparkSession

    def refresh(grain: tuple, scratch: Scratch) -> dict[str, Publication]:
        reports = DATA_SETS[grain]
        aggregates = sales.figures(facts, only(dimensions, *grain))
        if len(reports) > 1:
            aggregates = scratch.stage(aggregates)
        return publish_all(
            {name: report(aggregates) for name, report in reports.items()}, folder
        )

    with Scratch(spark) as scratch:
        groups = run_concurrently(
            spark, (partial(refresh, grain, scratch) for grain in DATA_SETS)
        )
    return {name: table for group in groups for name, table in group.items()}


def publish_mart(facts: DataFrame, dimensions: Members, folder: str) -> Publication:
    """Publish the star schema as one denormalized table, partitioned by `sale_month`.

    Facts without a date have a null month. Rebalancing keeps file sizes even when months are skewed.
    """
    rebalanced_df = sales.wide_sales(facts, dimensions).hint("rebalance", "sale_month")
    return publish(rebalanced_df, folder, partition_by="sale_month")
