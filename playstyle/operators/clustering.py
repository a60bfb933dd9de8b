"""k-means fitting, nearest-centre assignment and clustering metrics.

Fitting is MLlib's distributed k-means (k-means|| start, Lloyd iterations).
Scoring against a model uses the model's centres as literal expressions, so a
stored model, a row-shaped model and a freshly fitted one are all scored the
same way, with ties going to the lowest cluster id.

The silhouette under squared Euclidean distance is computed exactly without
pairing points: the sum of squared distances from a point p to the n points of
a cluster with coordinate sum S and sum of squared norms Q is
n·|p|² − 2·p·S + Q.  One aggregation gathers (n, S, Q, cost) per cluster — k
rows — and a second one averages the per-point silhouettes, so the work is
linear in the points and no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from playstyle.functions import vectors as V
from playstyle.functions.measures import EXACT_SUM_TYPE, exact_mean, exact_sum

CENTRES_SCHEMA = StructType(
    [StructField("cluster", IntegerType(), False), StructField("centre", ArrayType(DoubleType(), False), False)]
)


# Partitions of the points when the caller does not choose.  A fixed number keeps a
# fit's solution independent of how many points there are; raise it for a cluster.
PARTITIONS = 8


def prepare_points(
    points: DataFrame, features: str = "features", partitions: int | None = None, order_by: str | None = "sid"
) -> DataFrame:
    """Points with an MLlib vector column ``_v`` in a fixed layout, persisted for the iterations.

    k-means|| samples per partition, so the same points in another layout can
    give another (equally valid) solution.  Fixing the partition count and the
    order inside partitions makes a fit repeatable for tests and reruns.  The
    array column is kept for scoring.  Release the result with ``unpersist()``.
    """
    keep = [order_by] if order_by else []
    df = points.select(*keep, F.col(features).alias("features"), array_to_vector(F.col(features)).alias("_v"))
    partitions = partitions or PARTITIONS
    df = df.repartition(partitions, order_by) if order_by else df.repartition(partitions)
    if order_by:
        df = df.sortWithinPartitions(order_by, "features")
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_estimator(k: int = 4, seed: int = 1, max_iter: int = 200, tol: float = 1e-6) -> KMeans:
    """Euclidean k-means with the job's defaults (only k and the seed are chosen)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_v", predictionCol="_p")


def fit_prepared(prepared: DataFrame, k: int = 4, seed: int = 1, max_iter: int = 200) -> KMeansModel:
    """Fit k-means on points from :func:`prepare_points`; empty input is an error."""
    if prepared.isEmpty():
        raise ValueError("k-means needs at least one point; the input is empty")
    return kmeans_estimator(k, seed, max_iter).fit(prepared)


def kmeans_fit(
    points: DataFrame,
    k: int = 4,
    seed: int = 1,
    features: str = "features",
    partitions: int | None = None,
    order_by: str | None = "sid",
    max_iter: int = 200,
) -> KMeansModel:
    """Fit k-means on an array<double> column; empty input is an error."""
    df = prepare_points(points, features, partitions, order_by)
    try:
        return fit_prepared(df, k, seed, max_iter)
    finally:
        df.unpersist()


def scoring_features(pipeline: PipelineModel) -> PipelineModel:
    """Give a fitted pipeline the column names of stored feature tables and assignments."""
    pipeline.stages[-1].setFeaturesCol("features").setPredictionCol("prediction")
    return pipeline


def pipeline_fit(
    points: DataFrame,
    k: int = 4,
    seed: int = 1,
    features: str = "features",
    partitions: int | None = None,
    order_by: str | None = "sid",
    max_iter: int = 200,
) -> PipelineModel:
    """Fit a storable pipeline whose only stage is k-means."""
    df = prepare_points(points, features, partitions, order_by)
    try:
        if df.isEmpty():
            raise ValueError("k-means needs at least one point; the input is empty")
        return scoring_features(Pipeline(stages=[kmeans_estimator(k, seed, max_iter)]).fit(df))
    finally:
        df.unpersist()


def fit_with_sizes(
    points: DataFrame,
    k: int = 4,
    seed: int = 1,
    features: str = "features",
    partitions: int | None = None,
    order_by: str | None = "sid",
    max_iter: int = 200,
    storable: bool = False,
):
    """Fit k-means and count the points nearest each centre, building the points once.

    Returns ``(model, frame)`` where ``frame`` holds rows (cluster, centre,
    size).  The sizes are counted on the persisted points before they are
    released, so the input is not computed again; only k counts reach the
    driver.  ``storable`` fits the one-stage pipeline that can be saved.
    """
    df = prepare_points(points, features, partitions, order_by)
    try:
        if df.isEmpty():
            raise ValueError("k-means needs at least one point; the input is empty")
        estimator = kmeans_estimator(k, seed, max_iter)
        model = scoring_features(Pipeline(stages=[estimator]).fit(df)) if storable else estimator.fit(df)
        centres = centres_of(model)
        counted = cluster_sizes(assign_nearest(df.select("features"), centres, "features", "cluster")).collect()
    finally:
        df.unpersist()
    sizes = {int(r["cluster"]): int(r["size"]) for r in counted}
    rows = [(int(c), [float(x) for x in v], sizes.get(int(c), 0)) for c, v in sorted(centres.items())]
    frame = df.sparkSession.createDataFrame(rows, "cluster int, centre array<double>, size bigint")
    return model, frame


def centres_of(model) -> dict[int, list[float]]:
    """Centres of a fitted k-means model or of a pipeline ending in one, by cluster id."""
    if isinstance(model, PipelineModel):
        model = model.stages[-1]
    return {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}


def centres_frame(spark: SparkSession, centres: dict[int, Sequence[float]]) -> DataFrame:
    """A model's centres as rows (cluster, centre)."""
    rows = [(int(c), [float(x) for x in v]) for c, v in sorted(centres.items())]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def collect_centres(rows: DataFrame) -> dict[int, list[float]]:
    """Centres held as rows (cluster, centre) brought to the driver, one row per cluster of the model."""
    got = rows.select("cluster", "centre").collect()
    out = {int(r["cluster"]): [float(x) for x in r["centre"]] for r in got}
    if len(out) != len(got):
        raise ValueError("a model holds two centres with the same cluster id")
    return out


def assign_nearest(
    points: DataFrame, centres: dict[int, Sequence[float]], features: str = "features", out: str = "cluster"
) -> DataFrame:
    """Label each point with its nearest centre (ties to the lowest cluster id)."""
    return points.withColumn(out, V.nearest(F.col(features), centres)["cluster"])


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster sufficient statistics of an assignment: enough for silhouette and cost."""

    n: dict[int, int]
    sums: dict[int, list[float]]
    sq: dict[int, float]
    cost: dict[int, Decimal]

    @property
    def clusters(self) -> list[int]:
        return sorted(self.n)


def cluster_stats(
    assigned: DataFrame,
    dims: int,
    features: str = "features",
    cluster: str = "cluster",
    centres: dict[int, Sequence[float]] | None = None,
) -> ClusterStats:
    """One aggregation to k rows: count, coordinate sums, squared-norm sum and cost per cluster.

    With ``centres`` the cost is the sum of squared distances to the cluster's
    own centre; without, it is left at 0.
    """
    arr = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n"), exact_sum(V.squared_norm(arr, dims)).alias("q")]
    aggs += [exact_sum(V.element(arr, i)).alias(f"s{i}") for i in range(dims)]
    if centres:
        own = F.lit(0.0)
        for c, vec in sorted(centres.items()):
            own = F.when(F.col(cluster) == F.lit(int(c)), V.squared_distance(arr, vec)).otherwise(own)
        aggs.append(F.sum(own.cast(EXACT_SUM_TYPE)).alias("cost"))
    else:
        aggs.append(F.lit(0.0).alias("cost"))
    rows = assigned.groupBy(cluster).agg(*aggs).collect()
    return ClusterStats(
        n={int(r[cluster]): int(r["n"]) for r in rows},
        sums={int(r[cluster]): [float(r[f"s{i}"]) for i in range(dims)] for r in rows},
        sq={int(r[cluster]): float(r["q"]) for r in rows},
        cost={int(r[cluster]): Decimal(r["cost"] or 0) for r in rows},
    )


def _sq_total_to(arr: Column, norm2: Column, n: int, s: Sequence[float], q: float) -> Column:
    """Sum of squared distances from the point to the points of one cluster,
    from the cluster's count ``n``, coordinate sums ``s`` and squared-norm sum ``q``."""
    total = F.lit(float(n)) * norm2 - F.lit(2.0) * V.dot(arr, s) + F.lit(float(q))
    return F.greatest(total, F.lit(0.0))


def silhouette_columns(
    assigned: DataFrame, stats: ClusterStats, dims: int, features: str = "features", cluster: str = "cluster"
) -> DataFrame:
    """Add a, b and s for every point (squared Euclidean distance).

    a: mean distance to the other points of its cluster (NULL when it is alone);
    b: least mean distance to the points of another cluster (NULL with one cluster);
    s: (b - a) / max(a, b), 0 for a lone point, for a = b and with one cluster.

    The distance totals to every cluster are computed once per point into an
    array, so the expressions grow linearly with the number of clusters.
    """
    arr = F.col(features)
    norm2 = V.squared_norm(arr, dims)
    cl = F.col(cluster)
    ids = stats.clusters
    totals = [_sq_total_to(arr, norm2, stats.n[c], stats.sums[c], stats.sq[c]) for c in ids]
    staged = assigned.withColumn("_totals", F.array(*totals))
    total = [F.col("_totals")[i] for i in range(len(ids))]
    own = [F.when(cl == F.lit(c), total[i] / F.lit(float(stats.n[c] - 1))) for i, c in enumerate(ids) if stats.n[c] > 1]
    a = F.coalesce(*own, F.lit(None).cast("double")) if own else F.lit(None).cast("double")
    if len(ids) > 1:
        b = F.least(*[F.when(cl != F.lit(c), total[i] / F.lit(float(stats.n[c]))) for i, c in enumerate(ids)])
    else:
        b = F.lit(None).cast("double")
    out = staged.withColumn("a", a).withColumn("b", b).drop("_totals")
    s = (
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0))
        .when(F.col("a") == F.col("b"), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    )
    return out.withColumn("s", s)


def silhouette_value(
    assigned: DataFrame, stats: ClusterStats, dims: int, features: str = "features", cluster: str = "cluster"
) -> float | None:
    """Mean silhouette over all points; None when fewer than two clusters have points."""
    if len(stats.clusters) < 2:
        return None
    scored = silhouette_columns(assigned, stats, dims, features, cluster)
    return scored.agg(exact_mean(F.col("s"))).first()[0]


def silhouette_literal(assigned: DataFrame, dims: int, features: str = "features", cluster: str = "cluster") -> Column:
    """The mean silhouette of an assignment as a constant column ``silhouette``."""
    stats = cluster_stats(assigned, dims, features, cluster)
    return F.lit(silhouette_value(assigned, stats, dims, features, cluster)).cast("double").alias("silhouette")


def silhouette_score(
    assigned: DataFrame, dims: int, features: str = "features", cluster: str = "cluster"
) -> DataFrame:
    """One row: silhouette, n_points and n_clusters of an assignment."""
    stats = cluster_stats(assigned, dims, features, cluster)
    value = silhouette_value(assigned, stats, dims, features, cluster)
    spark = assigned.sparkSession
    return spark.createDataFrame(
        [(value, sum(stats.n.values()), len(stats.clusters))],
        "silhouette double, n_points bigint, n_clusters int",
    )


@dataclass(frozen=True)
class FitScore:
    """Metrics of one fit on one set of points."""

    silhouette: float | None
    cost: float
    n_points: int
    n_clusters: int


def score_assignment(
    points: DataFrame, centres: dict[int, Sequence[float]], dims: int, features: str = "features"
) -> FitScore:
    """Assign points to their nearest centres and measure silhouette and cost (two jobs)."""
    assigned = assign_nearest(points, centres, features, "cluster")
    stats = cluster_stats(assigned, dims, features, "cluster", centres)
    sil = silhouette_value(assigned, stats, dims, features, "cluster")
    return FitScore(sil, float(sum(stats.cost.values(), Decimal(0))), sum(stats.n.values()), len(stats.clusters))


def cluster_sizes(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Points per cluster."""
    return assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))


def centres_with_sizes(
    points: DataFrame, centres: dict[int, Sequence[float]], features: str = "features"
) -> DataFrame:
    """Rows (cluster, centre, size): each centre with the number of points nearest it."""
    spark = points.sparkSession
    sizes = cluster_sizes(assign_nearest(points, centres, features, "cluster"))
    frame = centres_frame(spark, centres)
    # Both sides hold one row per centre: a model-sized join.
    return (
        frame.join(F.broadcast(sizes), "cluster", "left")
        .select("cluster", "centre", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))
    )


def cluster_profiles(
    assigned: DataFrame, centres: dict[int, Sequence[float]], names: Sequence[str], features: str = "features"
) -> DataFrame:
    """Per cluster of the model: size, feature means and cost, empty clusters included."""
    arr = F.col(features)
    own = F.lit(0.0)
    for c, vec in sorted(centres.items()):
        own = F.when(F.col("cluster") == F.lit(int(c)), V.squared_distance(arr, vec)).otherwise(own)
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        *[exact_mean(V.element(arr, i)).alias(n) for i, n in enumerate(names)],
        exact_sum(own).alias("cost"),
    )
    spark = assigned.sparkSession
    frame = spark.createDataFrame([(int(c),) for c in sorted(centres)], "cluster int")
    return frame.join(F.broadcast(stats), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        *[F.col(n) for n in names],
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )
