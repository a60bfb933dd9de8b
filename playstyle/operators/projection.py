"""Principal components of the mean5 features and uncentred projections.

The covariance matrix is gathered in two aggregations over the points (means
first, then centred cross products, which avoids the cancellation of the
one-pass formula).  Only the 5×5 matrix reaches the driver, where its
eigen-decomposition is a few microseconds; projection is a dot product with
literal components, evaluated inside generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstyle.functions import vectors as V


@dataclass(frozen=True)
class Components:
    """Unit principal components (rows, by descending variance) and their variance shares."""

    loadings: list[list[float]]
    shares: list[float]
    n_points: int

    def prefix(self, dims: int) -> Components:
        """The first ``dims`` components: a smaller fit is a prefix of a larger one."""
        return Components(self.loadings[:dims], self.shares[:dims], self.n_points)


def covariance(points: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, int]:
    """Sample covariance (divisor n - 1) of the feature columns, and the point count."""
    first = points.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    n = int(first["n"])
    if n < 2:
        raise ValueError(f"principal components need at least two points, got {n}")
    means = [float(first[f"m{i}"]) for i in range(len(columns))]
    centred = [F.col(c) - F.lit(m) for c, m in zip(columns, means)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = points.agg(*[F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"]) / (n - 1)
    return cov, n


def pca_fit(points: DataFrame, columns: Sequence[str], dims: int = 3) -> Components:
    """Top ``dims`` unit eigenvectors of the sample covariance, by descending eigenvalue.

    Each component is signed so that its largest-magnitude loading is positive
    (the sign of an eigenvector is otherwise arbitrary).
    """
    if not 1 <= dims <= len(columns):
        raise ValueError(f"dims must be between 1 and {len(columns)}")
    cov, n = covariance(points, columns)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    total = float(np.sum(values))
    loadings, shares = [], []
    for idx in order[:dims]:
        vec = vectors[:, idx]
        if vec[int(np.argmax(np.abs(vec)))] < 0:
            vec = -vec
        loadings.append([float(x) for x in vec])
        shares.append(float(values[idx]) / total if total > 0 else 0.0)
    return Components(loadings, shares, n)


def components_frame(spark, comps: Components, names: Sequence[str]) -> DataFrame:
    """One row per component: its loadings under ``names`` and its variance share."""
    rows = [(i + 1, *vec, share) for i, (vec, share) in enumerate(zip(comps.loadings, comps.shares))]
    schema = "component int, " + ", ".join(f"{n} double" for n in names) + ", variance_share double"
    return spark.createDataFrame(rows, schema)


def pca_project(points: DataFrame, comps: Components, features: str = "features", prefix: str = "pc", keep=("sid",)) -> DataFrame:
    """Dot products of each uncentred, unscaled point with the components: pc1, pc2, ..."""
    arr = F.col(features)
    return points.select(*keep, *[V.dot(arr, vec).alias(f"{prefix}{i + 1}") for i, vec in enumerate(comps.loadings)])


def standardise(points: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """The feature array with each component centred on its mean and divided by its sample deviation.

    One aggregation gathers the ``dims`` means and deviations (Spark's
    mergeable central moments, stable in one pass); only those 2·dims numbers
    reach the driver, and the rescaling is a literal expression per row.  A
    component without spread (a constant, or a single point) becomes 0.
    """
    arr = F.col(features)
    stats = points.agg(
        *[F.avg(arr[i]).alias(f"m{i}") for i in range(dims)],
        *[F.stddev_samp(arr[i]).alias(f"s{i}") for i in range(dims)],
    ).first()
    scaled = []
    for i in range(dims):
        mean, dev = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or dev is None or dev == 0 or dev != dev:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((arr[i] - F.lit(float(mean))) / F.lit(float(dev)))
    return points.withColumn(features, F.array(*scaled))
