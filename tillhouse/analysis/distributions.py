"""Distribution statistics: exact summaries and fast approximations from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_missing
from tillhouse.model import MEASURES
from tillhouse.operators.ordering import cumulative_counts
from tillhouse.sources.rows import create_local_df
from tillhouse.sources.scratch import Scratch

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%. Quantile rank error is at most
# 1/2000 of the group size.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def summarize_measures(
    sales_df: DataFrame, group_col: str, scratch: Scratch
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles per group and measure.

    Quartiles are observed values, without interpolation. They are derived from cumulative value
    counts, so even a heavily skewed group never has to fit in a single partition.
    """
    stack_args = ", ".join(
        f"'{m}', avg(double({m})), stddev_samp({m})" for m in MEASURES
    )
    moments_df = sales_df.groupBy(group_col).agg(
        F.expr(
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, mean_value, sd_value)"
        )
    )
    cents_df = sales_df.selectExpr(
        group_col, *(f"bigint({name} * 100L) AS {name}" for name in MEASURES)
    )
    unpivoted_df = cents_df.unpivot(group_col, list(MEASURES), "measure", "cents")
    order_statistics = (
        F.expr(
            f"min(cents) FILTER (WHERE 4 * last_rank >= {quartile} * group_size) / 100 AS {name}"
        )
        for quartile, name in enumerate(
            ["min_value", "q1", "median", "q3", "max_value"]
        )
    )
    ranked_df = cumulative_counts(
        unpivoted_df, [group_col, "measure"], "cents", scratch
    )
    return (
        ranked_df.unionByName(moments_df, allowMissingColumns=True)
        .groupBy(group_col, "measure")
        .agg(
            F.expr("max(group_size) AS sale_count"),
            F.expr("max(mean_value) AS mean_value"),
            F.expr("max(sd_value) * int(min(cents) < max(cents)) AS sd_value"),
            *order_statistics,
        )
    )


def estimate_distinct_invoices(feed_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct invoices per branch; a null branch marks the grand total."""
    branch_sketches_df = (
        feed_df.filter(f"NOT {is_missing('branch')} AND NOT {is_missing('invoice_id')}")
        .groupBy("branch")
        .agg(
            F.count("*").alias("size"),
            F.hll_sketch_agg("invoice_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    # Guarantee a grand total row even when the input is empty.
    default_total_df = feed_df.sparkSession.sql("SELECT string(NULL), 0L, binary(NULL)")
    return (
        branch_sketches_df.selectExpr(
            "explode(array(branch, NULL)) AS branch", "size", "sketch"
        )
        .union(default_total_df)
        .groupBy("branch")
        .agg(
            F.sum("size").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "invoice_estimate"
            ),
        )
    )


def estimate_total_quantiles(
    sales_df: DataFrame, group_col: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of `total` per group. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        sales_df.groupBy(group_col)
        .agg(
            F.count("*").alias("sale_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("total", probabilities, _QUANTILE_ACCURACY).alias(
                "total_estimate"
            ),
        )
        .selectExpr(
            group_col, "sale_count", "inline(arrays_zip(percentile, total_estimate))"
        )
        .select(group_col, "percentile", "sale_count", "total_estimate")
    )


def find_frequent_invoices(feed_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find invoice IDs in at least a `min_support` fraction of rows, which are usually placeholders.

    A frequent-items sketch yields at most 2 / `min_support` candidates with no false negatives.
    A second scan counts only these, which avoids shuffling the long tail of ordinary invoices.
    """
    ids_df = feed_df.filter(f"NOT {is_missing('invoice_id')}").select("invoice_id")
    candidates = ids_df.freqItems(["invoice_id"], min_support / 2).first()[0]
    spark = feed_df.sparkSession
    candidates_df = create_local_df(
        spark, [(candidate,) for candidate in candidates], "suspect string"
    )
    joined_df = ids_df.join(
        F.broadcast(candidates_df), F.col("invoice_id") == F.col("suspect"), "left"
    )
    counts = dict(joined_df.groupBy("suspect").count().collect())
    # The tolerance prevents floating-point error from dropping an ID exactly at the threshold.
    min_count = sum(counts.values()) * min_support * (1 - 1e-12)
    frequent_rows = [
        (candidate, counts[candidate])
        for candidate in candidates
        if counts[candidate] >= min_count
    ]
    return create_local_df(
        spark, frequent_rows, "invoice_id string, row_estimate bigint"
    )
