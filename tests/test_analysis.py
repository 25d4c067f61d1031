"""Test k-means, PCA and sketches against brute-force NumPy and pandas implementations."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests.support import (
    feed,
    make_file_rows,
    make_dataframe,
    make_measures,
    sale,
    values,
)
from tillhouse.analysis import components, distributions, segments
from tillhouse.analysis.categories import decode
from tillhouse.analysis.moments import correlations, measure
from tillhouse.functions.parsing import MISSING_TOKENS
from tillhouse.jobs.explore import explore
from tillhouse.model import ARRIVAL_ORDER, CATEGORIES, FEATURES
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.plans.analysis import queries
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse import schemas

TOTAL_INDEX = FEATURES.index("total")


@pytest.fixture(scope="module")
def folder(sample_snapshot):
    return str(Path(sample_snapshot).with_name("sf0.01"))


@pytest.fixture(scope="module")
def facts(folder):
    return pd.read_parquet(f"{folder}/fact_sales.parquet").set_index("invoice_id")


def features(pdf):
    return pdf[list(FEATURES)].to_numpy(float)


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)[None]) ** 2).sum(axis=2)


def reference_pca(points):
    """Compute PCA loadings, variances and scores using singular value decomposition."""
    centred = points - points.mean(axis=0)
    _, singular_values, vectors = np.linalg.svd(centred, full_matrices=False)
    loadings = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in vectors[:2]])
    return loadings, singular_values**2 / (len(points) - 1), centred @ loadings.T


def assert_good_centroids(points, centroids):
    labels = squared_distances(points, centroids).argmin(axis=1)
    means = np.array([points[labels == i].mean(axis=0) for i in range(len(centroids))])
    quantile_buckets = np.array_split(
        points[np.argsort(points[:, TOTAL_INDEX])], len(centroids)
    )
    assert list(means[:, TOTAL_INDEX]) == sorted(means[:, TOTAL_INDEX])
    assert (
        np.linalg.norm(means - centroids, axis=1).max()
        < 0.02 * points[:, TOTAL_INDEX].std()
    )
    assert (squared_distances(points, means).argmin(axis=1) == labels).mean() > 0.99
    baseline_cost = sum(
        bucket.var(axis=0).sum() * len(bucket) for bucket in quantile_buckets
    )
    assert squared_distances(points, centroids).min(axis=1).sum() <= baseline_cost * (
        1 + 1e-9
    )


def make_facts(spark, row_overrides):
    rows = [
        make_measures(**overrides) | {"sale_id": n}
        for n, overrides in enumerate(row_overrides)
    ]
    return make_dataframe(spark, rows, schemas.FACT_SCHEMA)


def test_facts_and_new_sales_are_assigned_to_nearest_centroid(spark, folder, facts):
    scored = queries.score_new_sales_with_saved_segments(spark, folder).toPandas()
    centroids = np.stack(scored.groupby("segment").centre.first())
    assert_good_centroids(features(facts), centroids)

    sales = pd.read_parquet(f"{folder}/nds_sales.parquet").set_index("invoice_id")
    assigned = queries.segment_warehouse_sales(spark, folder).toPandas()
    for result, source in (
        (scored, sales[sales.is_transferred.eq(False)]),
        (assigned, facts),
    ):
        assert sorted(result.invoice_id) == sorted(source.index)
        sq_distances = squared_distances(
            features(source.loc[result.invoice_id]), centroids
        )
        assert list(result.segment) == list(sq_distances.argmin(axis=1))
        assert np.allclose(result.distance, np.sqrt(sq_distances.min(axis=1)))


def test_clustering_cost_is_no_worse_than_mllib(spark, folder):
    sales_df = Snapshot(spark, folder)["fact_sales"]
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(sales_df)
    mllib_cost = KMeans(k=3, seed=42, maxIter=300).fit(features_df).summary.trainingCost
    assert segments.fit_segments(sales_df).costs.sum() <= mllib_cost * 1.001


def test_profiles_aggregate_facts_by_segment_customer_type_and_gender(
    spark, folder, facts
):
    profiles = queries.customer_segment_profiles(spark, folder).toPandas()
    members = pd.read_parquet(f"{folder}/dim_members.parquet").query(
        "dim_name == 'customer'"
    )
    centroids = np.stack(profiles.groupby("segment").centre.first())
    labelled = facts.assign(
        segment=squared_distances(features(facts), centroids).argmin(axis=1)
    ).merge(members, how="left", left_on="customer_id", right_on="member_id")
    groups = labelled.fillna({"member_value": "", "gender": ""}).groupby(
        ["segment", "member_value", "gender"]
    )
    assert len(profiles) == groups.ngroups
    for row in profiles.itertuples():
        group = groups.get_group(
            (row.segment, row.customer_type or "", row.gender or "")
        )
        assert (row.sale_count, row.total_sum) == (len(group), group.total.sum())
        assert row.mean_rating == pytest.approx(group.rating.astype(float).mean())


def test_clustering_cost_decreases_as_k_increases(spark, folder, facts):
    models = (
        queries.choose_segment_count(spark, folder)
        .toPandas()
        .sort_values(["k", "segment"])
    )
    for k, model in models.groupby("k"):
        centroids = np.stack(model.centre)
        assert_good_centroids(features(facts), centroids)
        sq_distances = squared_distances(features(facts), centroids)
        assert list(model.sale_count) == list(
            np.bincount(sq_distances.argmin(1), minlength=k)
        )
        assert np.allclose(
            model.cost, np.bincount(sq_distances.argmin(1), sq_distances.min(1))
        )
    assert len(models) == 21
    assert models.groupby("k").cost.sum().is_monotonic_decreasing


def test_distinct_points_in_same_grid_cell_get_separate_segments(spark):
    sales_df = make_facts(spark, [{"rating": r} for r in ("7.0", "7.0", "7.1", "7.2")])
    models = segments.fit_segment_models(sales_df, [3, 5])
    assert [sorted(models[k].sizes) for k in (3, 5)] == [[1, 1, 2]] * 2


def test_outlier_does_not_merge_other_segments(spark):
    totals = [*range(10, 20), *range(500, 530), 99_999_999]
    model = segments.fit_segments(
        make_facts(spark, [{"total": str(t)} for t in totals])
    )
    assert list(model.sizes) == [10, 30, 1]


def reference_kmeans(points):
    """Run k-means with deterministic initialisation. Points must be sorted by total and ID."""
    centroids = points[[-(-len(points) * sextile // 6) - 1 for sextile in (1, 3, 5)]]
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(0) if i in labels else centroids[i]
                for i in range(3)
            ]
        )
        converged = ((new_centroids - centroids) ** 2).sum() <= 1e-4 * points.var(
            axis=0
        ).mean()
        centroids = new_centroids
        if converged:
            break
    return (
        centroids,
        np.bincount(squared_distances(points, centroids).argmin(axis=1), minlength=3),
        iteration,
    )


def test_deterministic_kmeans_matches_reference(spark, folder, facts):
    centroids, sizes, iterations = reference_kmeans(
        features(facts.sort_values(["total", "sale_id"]))
    )
    result = (
        queries.reproducible_kmeans_centres(spark, folder)
        .toPandas()
        .sort_values("segment")
    )
    assert (list(result.sale_count), set(result["rounds"])) == (
        list(sizes),
        {iterations},
    )
    assert np.allclose(features(result), centroids, rtol=1e-12)


@pytest.mark.parametrize("ratings", ["7", "777", "1928374"])
def test_deterministic_kmeans_breaks_ties_by_id_and_lowest_segment(spark, ratings):
    sales_df = make_facts(spark, [{"rating": rating} for rating in ratings])
    centroids, sizes, expected_iterations = reference_kmeans(
        features(sales_df.toPandas())
    )
    model, iterations = segments.fit_segments_deterministic(sales_df.repartition(3))
    assert (list(model.sizes), iterations) == (list(sizes), expected_iterations)
    assert np.allclose(model.centres, centroids)


def test_pca_matches_reference_svd(spark, folder, facts):
    loadings, variances, scores = reference_pca(features(facts))

    projected = (
        queries.pca_sale_projection(spark, folder).toPandas().set_index("invoice_id")
    )
    assert np.allclose(projected.loc[facts.index], scores, rtol=0, atol=1e-8)

    loading_rows = queries.pca_loadings(spark, folder).collect()
    assert len(loading_rows) == 14
    for row in loading_rows:
        feature_index = FEATURES.index(row.feature)
        variance = variances[row.component - 1]
        assert row[2:] == pytest.approx(
            (
                loadings[row.component - 1, feature_index],
                features(facts)[:, feature_index].mean(),
                variance,
                variance / variances.sum(),
            )
        )

    cells = np.minimum(
        (scores - scores.min(0)) / np.ptp(scores, axis=0) * 50, 49
    ).astype(int)
    grid = facts.groupby([cells[:, 0], cells[:, 1]]).total.agg(["size", "sum"])
    expected = [(*cell, size, total) for cell, size, total in grid.itertuples()]
    assert values(queries.pca_density_grid(spark, folder)) == expected

    centroids = segments.fit_segments(Snapshot(spark, folder)["fact_sales"]).centres
    labels = squared_distances(features(facts), centroids).argmin(axis=1)
    grid = facts.groupby([cells[:, 0], cells[:, 1], labels]).total.agg(["size", "sum"])
    segment_grid_df = queries.segment_density_grid(spark, folder)
    assert values(
        segment_grid_df, "cell_x", "cell_y", "segment", "sale_count", "total_sum"
    ) == [(*cell, size, total) for cell, size, total in grid.itertuples()]


def test_collinear_sales_have_constant_second_component_score(spark):
    row_overrides = [
        {"total": str(3 * n), "cost_of_goods_sold": str(7 * n)} for n in (1, 2, 4, 8)
    ]
    grid_df = components.build_density_grid(
        components.with_pca_scores(make_facts(spark, row_overrides))
    )
    assert values(grid_df, "cell_x", "cell_y") == [(0, 0), (7, 0), (21, 0), (49, 0)]
    assert components.with_pca_scores(make_facts(spark, row_overrides[:1])).isEmpty()


def test_correlations_are_stable_with_large_offset_and_null_for_constants(spark):
    df = spark.range(0, 30_000, 1, 11).selectExpr(
        "1e9 + id % 7 AS a", "id % 21 AS b", "0.1 AS c"
    )
    corr = {(a, b): r for a, b, r in correlations(spark, measure(df, "abc")).collect()}
    ids = np.arange(30_000)
    assert (
        corr["a", "b"]
        == corr["b", "a"]
        == pytest.approx(np.corrcoef(ids % 7, ids % 21)[0, 1])
    )
    assert (corr["a", "a"], corr["a", "c"], corr["c", "c"]) == (1, None, None)


def test_explore_writes_consistent_tables(spark, sample_snapshot, tmp_path):
    feed_df = Snapshot(spark, sample_snapshot).feed()
    tables = {name: table.read() for name, table in explore(feed_df, tmp_path).items()}

    decoded_df = decode(tables["sales"], tables["dictionaries"])
    assert values(decoded_df, *ARRIVAL_ORDER, *CATEGORIES) == values(
        filter_valid_rows(feed_df), *ARRIVAL_ORDER, *CATEGORIES
    )
    assert values(tables["count_by_city"]) == values(decoded_df.groupBy("city").count())
    assert tables["correlations"].count() == 196
    sales = tables["sales"].toPandas()
    centroids = np.array(
        [centroid for _, centroid in values(tables["segments"], "segment", "centre")]
    )
    assert_good_centroids(features(sales), centroids)
    assert list(sales.segment) == list(
        squared_distances(features(sales), centroids).argmin(axis=1)
    )
    assert np.allclose(
        sales[["pc1", "pc2"]], reference_pca(features(sales))[2], rtol=0, atol=1e-8
    )


def test_invoice_sketches_are_close_to_exact_counts(spark, folder):
    feed_rows = pd.read_parquet(
        f"{folder}/feed_rows.parquet", columns=["branch", "invoice_id"]
    )
    feed_rows = feed_rows.mask(feed_rows.isin(MISSING_TOKENS))

    counts = feed_rows.invoice_id.value_counts()
    frequent_invoices = counts[counts * 500 >= counts.sum()].to_dict()
    assert frequent_invoices
    assert (
        dict(values(queries.approx_frequent_invoices(spark, folder)))
        == frequent_invoices
    )

    groups = dict(iter(feed_rows.dropna().groupby("branch"))) | {
        None: feed_rows.dropna()
    }
    estimates = queries.approx_distinct_invoices(spark, folder).collect()
    assert len(estimates) == len(groups)
    for branch, row_count, estimate in estimates:
        assert row_count == len(groups[branch])
        assert estimate == pytest.approx(
            groups[branch].invoice_id.nunique(), rel=0.04, abs=1
        )


def test_frequent_invoice_threshold_is_inclusive(spark):
    ids = (
        ["often"] * 7
        + ["seldom"] * 6
        + [str(n) for n in range(3500 - 13)]
        + ["NA"] * 50
    )
    feed_df = feed(
        spark, make_file_rows("a.csv", [sale(invoice_id) for invoice_id in ids])
    )
    assert values(distributions.find_frequent_invoices(feed_df)) == [("often", 7)]


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(
    spark, folder, facts
):
    members = pd.read_parquet(f"{folder}/dim_members.parquet").query(
        "dim_name == 'product_line'"
    )
    product_lines = facts.product_line_id.map(
        members.set_index("member_id").member_value
    ).fillna("")
    estimates = queries.approx_total_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * product_lines.nunique()
    for product_line, percentile, row_count, estimate in estimates:
        totals = facts.total[product_lines == (product_line or "")]
        min_rank = (totals < estimate).sum() + 1
        max_rank = (totals <= estimate).sum()
        tolerance = row_count / 1000 + 1
        assert row_count == len(totals)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )
