"""Principal component analysis (PCA) of the measures, mean-centred but not scaled."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analysis.moments import Moments, measure
from tillhouse.model import FEATURES
from tillhouse.sources.rows import create_local_df

SCORE_COLUMNS = ("pc1", "pc2")

_LOADINGS_SCHEMA = """component int, feature string, loading double, feature_mean double,
    variance double, explained_share double"""


@dataclass(frozen=True)
class Components:
    """The top two principal components, stored as rows of `loadings`.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """

    moments: Moments
    loadings: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "Components":
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance())
        top_vectors = eigenvectors.T[::-1][: len(SCORE_COLUMNS)]
        signs = np.sign([vector[np.argmax(np.abs(vector))] for vector in top_vectors])
        return cls(
            moments, top_vectors * signs[:, None], np.maximum(eigenvalues[::-1], 0)
        )

    @property
    def defined(self) -> bool:
        """Whether there are at least two rows, as covariance, scores and loadings require."""
        return self.moments.count >= 2

    def project(self, df: DataFrame) -> DataFrame:
        """Add the two principal component scores to each row."""
        score_exprs = (
            " + ".join(
                f"(double({name}) - {mean}D) * {loading}D"
                for name, mean, loading in zip(
                    self.moments.names, self.moments.mean, vector
                )
            )
            for vector in self.loadings
        )
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in zip(SCORE_COLUMNS, score_exprs))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and explained variance."""
        total_variance = self.variances.sum()
        rows = [
            (
                component,
                name,
                loading,
                mean,
                variance,
                variance / total_variance if total_variance else None,
            )
            for component, (vector, variance) in enumerate(
                zip(self.loadings, self.variances), 1
            )
            for name, loading, mean in zip(
                self.moments.names, vector, self.moments.mean
            )
        ]
        return create_local_df(spark, rows if self.defined else [], _LOADINGS_SCHEMA)


def fit_pca(sales_df: DataFrame) -> Components:
    return Components.of(measure(sales_df, FEATURES))


def with_pca_scores(sales_df: DataFrame) -> DataFrame:
    """Fit PCA on the sales and add their scores. Return no rows if PCA is undefined."""
    components = fit_pca(sales_df)
    return components.project(sales_df).filter(F.lit(components.defined))


def build_density_grid(
    scored_df: DataFrame, num_bins: int = 50, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sale count and revenue by grid cell and `per` columns, for plotting at any scale.

    Each score's range is split into equal-width bins. A constant score falls in bin 0.
    """
    ranges = scored_df.selectExpr(
        *(f"array(min({s}), max({s})) AS {s}" for s in SCORE_COLUMNS)
    ).first()
    widths = [high - low if low is not None else 0 for low, high in ranges]

    def build_bin_expr(score_col: str, width: float) -> str:
        # When the points are collinear, the second score is only floating-point noise.
        if width <= 1e-12 * max(widths):
            return "0"
        bin_index = (
            f"floor(({score_col} - {ranges[score_col][0]}D) / {width}D * {num_bins})"
        )
        return f"int(least({bin_index}, {num_bins - 1}))"

    cell_x, cell_y = map(build_bin_expr, SCORE_COLUMNS, widths)
    return scored_df.groupBy(
        F.expr(f"{cell_x} AS cell_x"), F.expr(f"{cell_y} AS cell_y"), *per
    ).agg(F.count("*").alias("sale_count"), F.sum("total").alias("total_sum"))
