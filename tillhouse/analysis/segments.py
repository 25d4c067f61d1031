"""Sales segmentation using k-means on the seven unscaled features.

Each iteration of Lloyd's algorithm is one aggregation over all sales that returns a row per
centroid. MLlib's estimator isn't used because it doesn't accept initial centroids and can't share
scans across values of k.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analysis.seeding import Grid
from tillhouse.model import FEATURES
from tillhouse.operators.ordering import cumulative_counts, number_rows
from tillhouse.sources.publication import publish, open_publication
from tillhouse.sources.rows import to_ddl, create_local_df
from tillhouse.sources.scratch import Scratch

SEED = 42
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

_TOTAL_INDEX = FEATURES.index("total")
_CENTROIDS_SCHEMA = "segment int, centre array<double>, sale_count bigint, cost double"

# Squared distances below this are treated as floating-point error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Segments:
    """A k-means model: each cluster's centroid, sale count and sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segments":
        rows = sorted(open_publication(spark, folder).read().collect())
        return cls(
            *(
                np.array([row[c] for row in rows])
                for c in ("centre", "sale_count", "cost")
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        publish(self.describe(spark), folder)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per `segment` with its `centre`, `sale_count` and `cost`."""
        rows = zip(
            self.centres.tolist(), self.sizes.tolist(), self.costs.tolist(), strict=True
        )
        return create_local_df(
            spark, [(i, *row) for i, row in enumerate(rows)], _CENTROIDS_SCHEMA
        )

    def assign(self, sales: DataFrame) -> DataFrame:
        """Add the nearest `segment` (lowest id on ties), its `centre`, and the `distance` to it.

        A model fitted on empty input has no centroids and returns no rows.
        """
        centroids = self.centres if len(self.centres) else np.zeros((1, len(FEATURES)))
        centroids_sql = ", ".join(
            f"array({', '.join(f'{x}D' for x in centroid)})" for centroid in centroids
        )
        sq_dist_exprs = {
            f"gap_{segment}": " + ".join(
                f"pow(x_{i} - {x}D, 2)" for i, x in enumerate(centroid)
            )
            for segment, centroid in enumerate(centroids)
        }
        when_clauses = " ".join(
            f"WHEN {name} THEN {segment}" for segment, name in enumerate(sq_dist_exprs)
        )
        return (
            sales.filter(F.lit(len(self.centres) > 0))
            .selectExpr(
                "*", *(f"double({name}) AS x_{i}" for i, name in enumerate(FEATURES))
            )
            .selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in sq_dist_exprs.items())
            )
            .selectExpr("*", f"least({', '.join(sq_dist_exprs)}, double('inf')) AS gap")
            .selectExpr("*", f"CASE gap {when_clauses} END AS segment")
            .selectExpr(
                *sales.columns,
                "segment",
                f"array({centroids_sql})[segment] AS centre",
                "sqrt(gap) AS distance",
            )
        )


EMPTY_SEGMENTS = Segments(np.empty((0, len(FEATURES))), np.empty(0, int), np.empty(0))


def fit_segments(sales: DataFrame, k: int = 3, seed: int = SEED) -> Segments:
    """Fit k segments with a tolerance tight enough for labelling sales.

    Segments are numbered in ascending order of their centroid's total.
    """
    return fit_segment_models(sales, [k], seed, TOLERANCE / 5)[k]


def fit_segment_models(
    sales: DataFrame,
    k_values: Sequence[int],
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> dict[int, Segments]:
    """Fit one model per value of k, sharing scans across all models.

    A model has converged when another iteration would reduce its cost by a fraction smaller than
    `tolerance`. It has fewer than k segments only if the sales have fewer than k distinct points.
    """
    grid = Grid(sales)
    if not len(grid.weights):
        return dict.fromkeys(k_values, EMPTY_SEGMENTS)
    points = sales.selectExpr(*FEATURES, "1 AS weight")
    unconverged = {k: grid.best_centres(k, seed) for k in k_values}
    models = {}
    for _ in range(MAX_ITERATIONS):
        sorted_centroids = {
            k: c[np.argsort(c[:, _TOTAL_INDEX], kind="stable")]
            for k, c in unconverged.items()
        }
        unconverged = {}
        for k, (model, means) in zip(
            sorted_centroids,
            _run_lloyd_iteration(points, list(sorted_centroids.values())),
            strict=True,
        ):
            non_empty = model.sizes > 0
            models[k] = Segments(
                model.centres[non_empty], model.sizes[non_empty], model.costs[non_empty]
            )
            if not non_empty.all() and (outlier := _find_farthest_point(points, model)):
                means[np.argmin(non_empty)] = outlier
                unconverged[k] = means
            elif not _has_converged(model, means, tolerance):
                unconverged[k] = means
        if not unconverged:
            break
    return models


def fit_segments_deterministic(sales: DataFrame, k: int = 3) -> tuple[Segments, int]:
    """Fit segments reproducibly on any Spark cluster; return the model and the iteration count.

    Centroids start at the median sales of k equal-frequency bins, ordered by total and then
    `sale_id`. Fitting stops once their shift is negligible relative to the feature variance.
    Iterations run over the distinct points, whose count levels off as sales grow, and use integer
    hundredths so that sums are exact in any order.
    """
    variance_sum_sql = " + ".join(f"var_pop({name} * 100D)" for name in FEATURES)
    row_count, variance = sales.selectExpr(
        "count(*)", f"({variance_sum_sql}) / {len(FEATURES)}"
    ).first()
    if not row_count:
        return EMPTY_SEGMENTS, 0
    scaled_sales = sales.selectExpr(
        "sale_id", *(f"bigint({n} * 100L) AS {n}" for n in FEATURES)
    )
    with Scratch(sales.sparkSession) as scratch:
        points = scratch.stage(
            scaled_sales.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
        )
        ranks = [-(-row_count * (2 * bin_id + 1) // (2 * k)) for bin_id in range(k)]
        centroids, iterations, shift = (
            _get_points_at_ranks(scaled_sales, ranks, scratch),
            0,
            np.inf,
        )
        while shift > TOLERANCE * variance and iterations < MAX_ITERATIONS:
            [(_, means)] = _run_lloyd_iteration(points, [centroids])
            centroids, iterations, shift = (
                means,
                iterations + 1,
                ((means - centroids) ** 2).sum(),
            )
        [(model, _)] = _run_lloyd_iteration(points, [centroids])
    return Segments(model.centres / 100, model.sizes, model.costs / 100**2), iterations


def profile_segments(
    model: Segments, facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate each segment's sales by customer type and gender."""
    class_stats = (
        model.assign(facts)
        .join(customers, "customer_id", "left")
        .groupBy("segment", "customer_type", "gender")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total").alias("total_sum"),
            F.expr("avg(double(rating)) AS mean_rating"),
        )
    )
    centroids = model.describe(facts.sparkSession).select("segment", "centre")
    return class_stats.join(centroids, "segment").select(
        "segment",
        "customer_type",
        "gender",
        "centre",
        "sale_count",
        "total_sum",
        "mean_rating",
    )


def _run_lloyd_iteration(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[tuple[Segments, np.ndarray]]:
    """Evaluate each set of centroids on weighted points and compute the updated centroids.

    Distances are computed per Arrow batch because SQL expressions would be recompiled on every
    iteration.
    """
    sum_cols = ["size", "cost", *FEATURES]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, *features = (column.to_numpy() for column in batch.columns)
            for model_id, centroids in enumerate(centroid_sets):
                sq_dists = sum(
                    (x - centroids[:, [i]]) ** 2 for i, x in enumerate(features)
                )
                labels, k = sq_dists.argmin(axis=0), len(centroids)
                totals = [
                    np.bincount(labels, weights * x, k)
                    for x in (1, sq_dists.min(0), *features)
                ]
                yield pa.record_batch(
                    [[model_id] * k, range(k), *totals], ["model", "segment", *sum_cols]
                )

    cluster_sums = (
        points.selectExpr(
            *(f"double({name}) AS {name}" for name in ("weight", *FEATURES))
        )
        .mapInArrow(
            compute_partial_sums,
            f"model bigint, segment bigint, {to_ddl(dict.fromkeys(sum_cols, 'double'))}",
        )
        .groupBy("model", "segment")
        .sum(*sum_cols)
    )
    results = [
        (Segments(c, np.zeros(len(c), int), np.zeros(len(c))), c.copy())
        for c in centroid_sets
    ]
    for model_id, segment, size, cost, *totals in cluster_sums.collect():
        model, means = results[model_id]
        model.sizes[segment], model.costs[segment] = size, cost
        if size:
            means[segment] = np.array(totals) / size
    return results


def _has_converged(model: Segments, means: np.ndarray, tolerance: float) -> bool:
    """Check whether the cost reduction and the largest centroid shift are both within tolerance."""
    shifts = ((means - model.centres) ** 2).sum(axis=1)
    threshold = max(tolerance * model.costs.sum() / model.sizes.sum(), _EPSILON)
    return (
        np.average(shifts, weights=model.sizes) <= threshold
        and shifts.max() <= 10 * threshold
    )


def _find_farthest_point(points: DataFrame, model: Segments) -> list[float] | None:
    """Return the point farthest from its centroid, or None if every point lies on a centroid."""
    farthest = model.assign(points).agg(F.max(F.struct("distance", *FEATURES)))
    distance, *point = map(float, farthest.first()[0])
    return point if distance**2 > _EPSILON else None


def _get_points_at_ranks(
    scaled_sales: DataFrame, ranks: Sequence[int], scratch: Scratch
) -> np.ndarray:
    """Return the features of the sales at the given ranks, ordered by total and then `sale_id`.

    Cumulative counts locate the total at each rank, so only the sales that tie on it are sorted.
    """
    totals = scaled_sales.selectExpr("0 AS everything", "total")
    rank_keys = (
        cumulative_counts(totals, ["everything"], "total", scratch)
        .withColumn("rank", F.explode(F.lit(list(ranks))))
        .filter("last_rank - repeats < rank AND rank <= last_rank")
        .selectExpr("total", "rank - last_rank + repeats AS place")
    )
    rank_keys = sorted(map(tuple, rank_keys.collect()))
    ties = scaled_sales.filter(F.col("total").isin([total for total, _ in rank_keys]))
    selected_sales = number_rows(
        ties, "place", ["sale_id"], scratch, within="total"
    ).filter(
        " OR ".join(
            f"total = {total} AND place = {row_number}"
            for total, row_number in rank_keys
        )
    )
    points_by_key = {
        (row.total, row.place): [row[name] for name in FEATURES]
        for row in selected_sales.collect()
    }
    return np.array([points_by_key[key] for key in rank_keys], dtype=float)
