"""Exploratory analysis of the feed and the stored sales."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import components, distributions, segments
from tillhouse.analysis.categories import count_sales
from tillhouse.jobs import explore
from tillhouse.model import (
    ARRIVAL_ORDER,
    BRANCH,
    CATEGORIES,
    CUSTOMER,
    FEATURES,
    PRODUCT_LINE,
)
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.operators.members import with_dimension_values
from tillhouse.sources.publication import publish
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot


def explore_sales_feed(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Run the full feed analysis and return each valid row's codes, segment and two PCA scores."""
    tables = explore.explore(
        Snapshot(spark, snapshot_folder).feed(), Scratch(spark).folder("analysis")
    )
    code_columns = (f"{field}_code" for field in CATEGORIES)
    sales = tables["sales"].read()
    return sales.select(
        *ARRIVAL_ORDER,
        "invoice_id",
        *code_columns,
        "segment",
        *components.SCORE_COLUMNS,
    )


def sales_count_by_branch(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Count valid feed rows per branch."""
    return count_sales(
        filter_valid_rows(Snapshot(spark, snapshot_folder)["feed_rows"]), "branch"
    )


def sales_count_by_city(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Count valid feed rows per city."""
    return count_sales(
        filter_valid_rows(Snapshot(spark, snapshot_folder)["feed_rows"]), "city"
    )


def sales_count_by_product_line(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Count valid feed rows per product line."""
    return count_sales(
        filter_valid_rows(Snapshot(spark, snapshot_folder)["feed_rows"]), "product_line"
    )


def encode_categories(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Label-encode and write the valid rows, and return the encoding dictionaries.

    Codes for each of the six categorical fields are assigned in sorted value order.
    """
    feed = Snapshot(spark, snapshot_folder).feed()
    return explore.encode_feed(feed, Scratch(spark).folder("encoded"))[
        "dictionaries"
    ].read()


def correlation_matrix(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Compute Pearson correlations among the feed's eight measures and six encoded categories."""
    return explore.correlate_feed(Snapshot(spark, snapshot_folder).feed())


def branch_measure_summary(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Compute the mean, dispersion, min, max and exact quartiles of each measure per branch."""
    snapshot = Snapshot(spark, snapshot_folder)
    sales = with_dimension_values(
        snapshot.spread("nds_sales"), snapshot.lookups(BRANCH)
    )
    return distributions.summarize_measures(sales, "branch", Scratch(spark))


def approx_distinct_invoices(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Estimate the distinct invoice count per branch and for the whole feed."""
    return distributions.estimate_distinct_invoices(
        Snapshot(spark, snapshot_folder)["feed_rows"]
    )


def approx_total_quantiles(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Estimate percentiles of the fact table's sale totals per product line."""
    snapshot = Snapshot(spark, snapshot_folder)
    facts = with_dimension_values(
        snapshot["fact_sales"], snapshot.dimensions(PRODUCT_LINE)
    )
    return distributions.estimate_total_quantiles(facts, "product_line")


def approx_frequent_invoices(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find placeholder invoice ids that account for at least 0.2% of feed rows."""
    return distributions.find_frequent_invoices(
        Snapshot(spark, snapshot_folder)["feed_rows"]
    )


def segment_warehouse_sales(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Fit and save a three-segment model, and return each fact's segment and centroid distance."""
    facts = _read_facts(spark, snapshot_folder)
    scratch = Scratch(spark)
    model = segments.fit_segments(facts)
    model.save(spark, scratch.folder("centres"))
    assignments = model.assign(facts).select("invoice_id", "segment", "distance")
    return publish(assignments, scratch.folder("segments")).read()


def customer_segment_profiles(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Cluster the facts into three segments and profile each by customer class."""
    snapshot = Snapshot(spark, snapshot_folder)
    facts = snapshot["fact_sales"]
    customers = snapshot.dimensions(CUSTOMER)[CUSTOMER]
    return segments.profile_segments(segments.fit_segments(facts), facts, customers)


def choose_segment_count(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Return centroids, sizes and costs for one to six segments, for use with the elbow method."""
    models = segments.fit_segment_models(
        _read_facts(spark, snapshot_folder), range(1, 7)
    )
    summaries = (
        model.describe(spark).selectExpr(f"{k} AS k", "*")
        for k, model in models.items()
    )
    return reduce(DataFrame.union, summaries)


def score_new_sales_with_saved_segments(
    spark: SparkSession, snapshot_folder: str
) -> DataFrame:
    """Fit and save a segment model on the facts, then reload it to score untransferred sales."""
    snapshot = Snapshot(spark, snapshot_folder)
    model_folder = Scratch(spark).folder("centres")
    segments.fit_segments(snapshot["fact_sales"]).save(spark, model_folder)
    untransferred_df = snapshot["nds_sales"].filter("NOT is_transferred")
    scored_df = segments.Segments.load(spark, model_folder).assign(untransferred_df)
    return scored_df.select("invoice_id", "segment", "centre", "distance")


def reproducible_kmeans_centres(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Fit three k-means centroids on the facts, deterministic across Spark clusters and runs."""
    model, n_iterations = segments.fit_segments_deterministic(
        _read_facts(spark, snapshot_folder)
    )
    coordinates = (f"centre[{idx}] AS {name}" for idx, name in enumerate(FEATURES))
    summary = model.describe(spark)
    return summary.selectExpr(
        "segment", "sale_count", f"{n_iterations} AS rounds", *coordinates
    )


def pca_sale_projection(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Project each fact onto the first two principal components."""
    scored_df = components.with_pca_scores(_read_facts(spark, snapshot_folder))
    return scored_df.select("invoice_id", *components.SCORE_COLUMNS)


def pca_loadings(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Return the loadings and explained variance of the facts' first two principal components."""
    return components.fit_pca(_read_facts(spark, snapshot_folder)).describe(spark)


def pca_density_grid(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Bin the facts' two PCA scores into a 50 by 50 grid of counts for plotting."""
    return components.build_density_grid(
        components.with_pca_scores(_read_facts(spark, snapshot_folder))
    )


def segment_density_grid(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Build the PCA density grid per segment, for a scatter plot coloured by segment."""
    facts = _read_facts(spark, snapshot_folder)
    scored_df = segments.fit_segments(facts).assign(components.with_pca_scores(facts))
    return components.build_density_grid(scored_df, per=["segment"])


def _read_facts(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    return Snapshot(spark, snapshot_folder)["fact_sales"]
