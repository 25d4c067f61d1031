"""Compute means, covariances and correlations of many columns in a single pass.

Fourteen columns have 105 covariances. As SQL aggregates, each keeps its own running means; one
matrix product per Arrow batch does the same work several times faster. Partial aggregates are
merged with the pairwise update of Chan, Golub and LeVeque, which avoids catastrophic cancellation.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.rows import create_local_df

# Partial aggregates are first merged in this many partitions to bound the rows sent to the driver.
_NUM_GROUPS = 8
_PARTIAL_SCHEMA = (
    "count bigint, mean array<double>, scatter array<double>, extremes array<double>"
)


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics for a set of columns.

    `scatter` sums the products of deviations; `extremes` holds the minima and the maxima.
    """

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray
    extremes: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix that has one row per column name."""
        count = values.shape[1]
        mean = values.sum(axis=1) / max(count, 1)
        centred = values - mean[:, None]
        extremes = [
            values.min(axis=1, initial=np.inf),
            values.max(axis=1, initial=-np.inf),
        ]
        return cls(tuple(names), count, mean, centred @ centred.T, np.array(extremes))

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        scatter = (
            self.scatter + other.scatter + np.outer(delta, delta) * self.count * weight
        )
        minima = np.minimum(self.extremes[0], other.extremes[0])
        maxima = np.maximum(self.extremes[1], other.extremes[1])
        mean = self.mean + delta * weight
        return Moments(self.names, count, mean, scatter, np.array([minima, maxima]))

    def select(self, names: Sequence[str]) -> "Moments":
        idx = [self.names.index(name) for name in names]
        scatter = self.scatter[np.ix_(idx, idx)]
        return Moments(
            tuple(names), self.count, self.mean[idx], scatter, self.extremes[:, idx]
        )

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix, with exact zeros for constant columns."""
        non_constant = self.extremes[0] < self.extremes[1]
        return (
            self.scatter * np.outer(non_constant, non_constant) / max(self.count - 1, 1)
        )


def measure(df: DataFrame, names: Sequence[str]) -> Moments:
    """Compute the moments of the given numeric columns, which must not contain nulls."""
    empty = Moments.of(names, np.empty((len(names), 0)))

    def merge_partials(partials: Iterable[dict]) -> Moments:
        return reduce(
            Moments.__add__,
            (_deserialize_moments(names, partial) for partial in partials),
            empty,
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            Moments.of(names, np.array(batch.columns)) for batch in batches
        )
        yield _serialize_moments(reduce(Moments.__add__, batch_moments, empty))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            merge_partials(
                partial for batch in batches for partial in batch.to_pylist()
            )
        )

    partials_df = (
        df.selectExpr(*(f"double({name}) AS {name}" for name in names))
        .mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        .repartition(_NUM_GROUPS)
        .mapInArrow(merge_partition, _PARTIAL_SCHEMA)
    )
    return merge_partials(row.asDict() for row in partials_df.collect())


def correlations(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return Pearson's `r` for every ordered pair of columns, or null where either is constant."""
    covariance = moments.covariance()
    stddev = np.sqrt(np.diag(covariance))

    def pearson_r(a: int, b: int) -> float | None:
        if not (stddev[a] and stddev[b]):
            return None
        return (
            1.0
            if a == b
            else float(np.clip(covariance[a, b] / (stddev[a] * stddev[b]), -1, 1))
        )

    pairs = product(enumerate(moments.names), repeat=2)
    rows = [(name_a, name_b, pearson_r(a, b)) for (a, name_a), (b, name_b) in pairs]
    return create_local_df(spark, rows, "col_a string, col_b string, r double")


def _serialize_moments(moments: Moments) -> pa.RecordBatch:
    arrays = {
        name: [getattr(moments, name).ravel()]
        for name in ("mean", "scatter", "extremes")
    }
    return pa.record_batch({"count": [moments.count], **arrays})


def _deserialize_moments(names: Sequence[str], partial: dict) -> Moments:
    scatter, extremes = (
        np.reshape(partial[n], (-1, len(names))) for n in ("scatter", "extremes")
    )
    return Moments(
        tuple(names), partial["count"], np.array(partial["mean"]), scatter, extremes
    )
