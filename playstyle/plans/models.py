"""Jobs that fit, store, load and score k-means models and principal components.

Fitting, assignment and metrics run on the executors; only model-sized values
(centres, the 5×5 covariance, per-cluster sums and the metrics) reach the
driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playstyle import schema as S
from playstyle.functions import vectors as V
from playstyle.functions.measures import crawl_seconds, exact_sum
from playstyle.operators import clustering as K
from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.operators import projection as P
from playstyle.operators import text as TX
from playstyle.plans import inputs as I
from playstyle.session import run_dir, stored

DEFAULT_MODEL = "kda3_k4"
SWEEP_KS = tuple(range(2, 10))
PCA_DIMS = (1, 2, 3)
PCA_NAMES = ("kill", "death", "assist", "wards", "cs_per_min")


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """Centres of k-means on the cohort's kda3 points (no probes), with their sizes."""
    _, frame = K.fit_with_sizes(I.kda3_points(spark, data_dir), k=k, seed=seed, partitions=partitions)
    return frame


def storable_kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """As :func:`kmeans_fit`, as a one-stage pipeline that ``save_model`` can store."""
    _, frame = K.fit_with_sizes(I.kda3_points(spark, data_dir), k=k, seed=seed, partitions=partitions, storable=True)
    return frame


def assign_clusters(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Each point of the model's space labelled with its nearest stored centre."""
    space, centres = I.saved_model(spark, data_dir, model_name)
    points = I.points_of_space(spark, data_dir, space)
    return K.assign_nearest(points, centres).select("sid", "features", "cluster")


def _dims_of(space: str) -> int:
    return len(S.SPACES[space])


def silhouette_score(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    space, _ = I.saved_model(spark, data_dir, model_name)
    return K.silhouette_score(stored(assign_clusters(spark, data_dir, model_name), "assigned"), _dims_of(space))


def training_cost(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Sum of squared distances of the points to their nearest stored centre."""
    space, centres = I.saved_model(spark, data_dir, model_name)
    points = I.points_of_space(spark, data_dir, space)
    d2 = V.nearest(F.col("features"), centres)["d2"]
    return points.agg(
        F.lit(model_name).alias("model_name"),
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(exact_sum(d2), F.lit(0.0)).alias("cost"),
    )


def silhouette_per_player(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """a, b and s of every point under a stored model."""
    space, _ = I.saved_model(spark, data_dir, model_name)
    dims = _dims_of(space)
    assigned = stored(assign_clusters(spark, data_dir, model_name), "assigned")
    stats = K.cluster_stats(assigned, dims)
    return K.silhouette_columns(assigned, stats, dims).select("sid", "cluster", "a", "b", "s")


def cluster_profiles(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Size, feature means and cost of each cluster of a stored kda3 model."""
    space, centres = I.saved_model(spark, data_dir, model_name)
    if space != "kda3":
        raise ValueError(f"model {model_name!r} is not a kda3 model")
    assigned = assign_clusters(spark, data_dir, model_name)
    return K.cluster_profiles(assigned, centres, ("mean_kda", "mean_wards", "mean_cs_per_min"))


def saved_model_agreement(
    spark: SparkSession, data_dir: str, first: str = "kda3_k4", second: str = "kda3_k6"
) -> DataFrame:
    """How the clusters of two stored kda3 models overlap on the cohort's points."""
    space_a, centres_a = I.saved_model(spark, data_dir, first)
    space_b, centres_b = I.saved_model(spark, data_dir, second)
    if space_a != "kda3" or space_b != "kda3":
        raise ValueError("both models must be kda3 models")
    arr = F.col("features")
    return (
        I.kda3_points(spark, data_dir)
        .select(
            V.nearest(arr, centres_a)["cluster"].alias("cluster_k4"),
            V.nearest(arr, centres_b)["cluster"].alias("cluster_k6"),
        )
        .groupBy("cluster_k4", "cluster_k6")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )


def style_changes_between_snapshots(
    spark: SparkSession,
    data_dir: str,
    from_update_at: int = 1570914960,
    to_update_at: int = C.SNAPSHOT,
    max_rank: int = C.MAX_RANK,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Players whose nearest stored centre differs between two crawls."""
    space, centres = I.saved_model(spark, data_dir, model_name)
    if space != "kda3":
        raise ValueError(f"model {model_name!r} is not a kda3 model")

    def labelled(update_at, name):
        points = I.kda3_points(spark, data_dir, update_at, max_rank)
        return points.select("sid", V.nearest(F.col("features"), centres)["cluster"].alias(name))

    joined = labelled(from_update_at, "cluster_from").join(labelled(to_update_at, "cluster_to"), "sid")
    return joined.select("sid", "cluster_from", "cluster_to", (F.col("cluster_from") != F.col("cluster_to")).alias("changed"))


def clusters_per_crawl(
    spark: SparkSession, data_dir: str, max_rank: int = C.MAX_RANK, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """(updateAt, sid, cluster): every crawl's ranked kda3 points labelled by a stored kda3 model.

    One aggregation over all crawls builds the points (``features_per_snapshot``);
    the centres are literals in the labelling expression, so no join is needed.
    ``updateAt`` is in seconds, also for crawls stored in milliseconds.
    """
    space, centres = I.saved_model(spark, data_dir, model_name)
    if space != "kda3":
        raise ValueError(f"model {model_name!r} is not a kda3 model")
    docs = I.documents(spark, data_dir, S.MEASURE_FIELDS).withColumn("updateAt", crawl_seconds(F.col("updateAt")))
    per_crawl = FT.features_per_snapshot(docs, max_rank)
    points = FT.assemble_vector(per_crawl, keep=("updateAt", "sid"))
    return points.select("updateAt", "sid", V.nearest(F.col("features"), centres)["cluster"].alias("cluster"))


def cluster_drift_per_crawl(
    spark: SparkSession, data_dir: str, max_rank: int = C.MAX_RANK, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Per crawl, the number and share of ranked players in each cluster of a stored model.

    Follows how the ladder's mix of play styles shifts from crawl to crawl.
    Counts are partially aggregated before the shuffle; the share's window runs
    over the aggregated rows, at most one per (crawl, cluster).  Clusters
    without players in a crawl have no row.
    """
    counts = clusters_per_crawl(spark, data_dir, max_rank, model_name).groupBy("updateAt", "cluster").agg(
        F.count(F.lit(1)).alias("n_players")
    )
    total = F.sum("n_players").over(Window.partitionBy("updateAt"))
    return counts.select("updateAt", "cluster", "n_players", (F.col("n_players") / total).alias("share"))


def player_style_history(
    spark: SparkSession, data_dir: str, max_rank: int = C.MAX_RANK, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Each player's cluster in every crawl they were ranked in, with the cluster of their previous crawl.

    One row per (sid, updateAt).  ``prev_update_at`` and ``prev_cluster`` are
    those of the player's latest earlier crawl (NULL on the first),
    ``changed`` says whether the cluster differs from it, and ``crawl_seq``
    numbers the player's crawls from 1.  Documents without a crawl time have
    no place in the sequence and are left out.  Points are aggregated to one
    per (crawl, player) before the window, so a player's window holds at most
    one row per crawl however many documents or games they have.
    """
    labelled = clusters_per_crawl(spark, data_dir, max_rank, model_name).filter(F.col("updateAt").isNotNull())
    by_player = Window.partitionBy("sid").orderBy("updateAt")
    prev_cluster = F.lag("cluster").over(by_player)
    return labelled.select(
        "sid",
        "updateAt",
        "cluster",
        F.lag("updateAt").over(by_player).alias("prev_update_at"),
        prev_cluster.alias("prev_cluster"),
        (F.col("cluster") != prev_cluster).alias("changed"),
        F.row_number().over(by_player).alias("crawl_seq"),
    )


def scored_points(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    update_at: int = C.SNAPSHOT,
    max_rank: int = C.MAX_RANK,
) -> DataFrame:
    """(sid, features, prediction) of the cohort's kda3 points and the probes under a stored model."""
    space, centres = I.saved_model(spark, data_dir, model_name)
    if space != "kda3":
        raise ValueError(f"model {model_name!r} is of space {space!r}, not kda3")
    points = I.kda3_with_probes(spark, data_dir, update_at, max_rank)
    packed = points.select("sid", F.array(*[F.col(c) for c in S.KDA3]).alias("features"))
    return K.assign_nearest(packed, centres, out="prediction")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    update_at: int = C.SNAPSHOT,
    max_rank: int = C.MAX_RANK,
    out_path: str | None = None,
) -> DataFrame:
    """Cohort kda3 points and probes scored with a stored model, without training.

    The assignments (sid, features, prediction) are written as Parquet to
    ``out_path`` (by default a fresh folder in the shared folder), replacing
    earlier output, and the result is read back from there, so the silhouette
    pass does not recompute the features.
    """
    out_path = out_path or run_dir(spark, "scored")
    scored_points(spark, data_dir, model_name, update_at, max_rank).write.mode("overwrite").parquet(out_path)
    assigned = spark.read.parquet(out_path)
    return assigned.select(
        "sid",
        *[F.col("features")[i].alias(c) for i, c in enumerate(S.KDA3)],
        F.col("prediction").alias("cluster"),
        K.silhouette_literal(assigned, 3, cluster="prediction"),
    )


def project_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored points reduced to (sid, features, prediction)."""
    return scored_points(spark, data_dir)


def format_assignment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.format_assignment_lines(project_assignments(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(space, k, silhouette, cost) of every model held in saved_centres, space = model name."""
    rows = []
    totals = stored(I.cohort_totals(spark, data_dir), "totals")
    for name in I.saved_model_names(spark, data_dir):
        space, centres = I.saved_model(spark, data_dir, name)
        score = K.score_assignment(I.points_of_totals(totals, space), centres, _dims_of(space))
        rows.append((name, len(centres), score.silhouette, score.cost))
    return spark.createDataFrame(rows, "space string, k int, silhouette double, cost double")


def format_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.format_metric_lines(model_metrics(spark, data_dir))


def cluster_point_series(
    spark: SparkSession,
    data_dir: str,
    clusters=None,
    model_name: str = DEFAULT_MODEL,
    out_path: str | None = None,
) -> DataFrame:
    """Plot-ready 3-D points tagged by cluster, written partitioned by cluster to
    ``out_path`` (by default a fresh folder in the shared folder) and read back,
    so a plot of one cluster reads only that cluster's files."""
    assigned = assign_clusters(spark, data_dir, model_name)
    points = points_by_cluster(assigned.withColumnRenamed("cluster", "prediction"), clusters)
    out_path = out_path or run_dir(spark, "cluster_points")
    points.write.mode("overwrite").partitionBy("prediction").parquet(out_path)
    # The schema is declared, since a folder without rows does not tell it.
    return spark.read.schema(points.schema).parquet(out_path).select("prediction", "sid", "x", "y", "z")


def points_by_cluster(assignments: DataFrame, clusters=None, features: str = "features") -> DataFrame:
    """(prediction, sid, x, y, z) of the rows whose cluster is in ``clusters`` (default all)."""
    arr = F.col(features)
    out = assignments.select(
        F.col("prediction").cast("int").alias("prediction"), "sid", arr[0].alias("x"), arr[1].alias("y"), arr[2].alias("z")
    )
    if clusters is not None:
        out = out.filter(F.col("prediction").isin([int(c) for c in clusters]))
    return out


def probe_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre and distance of each complete probe point under every stored kda3 model."""
    probe_rows = I.probes(spark, data_dir)
    complete = probe_rows.filter(F.col("kda").isNotNull() & F.col("avg_wards").isNotNull() & F.col("avg_cs_per_min").isNotNull())
    arr = F.array(*[F.col(c) for c in S.KDA3])
    parts = []
    for name in I.saved_model_names(spark, data_dir, "kda3"):
        _, centres = I.saved_model(spark, data_dir, name)
        near = V.nearest(arr, centres)
        parts.append(
            complete.select(
                "probe_id",
                F.lit(name).alias("model_name"),
                "sid",
                near["cluster"].alias("cluster"),
                F.sqrt(near["d2"]).alias("distance"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "probe_id bigint, model_name string, sid string, cluster int, distance double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def probe_nearest_players(spark: SparkSession, data_dir: str, n: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``n`` cohort players nearest to each complete probe point.

    Every player row yields one (probe, distance) candidate per probe; a first
    ranking inside (probe, salt) groups, with the salt a hash of the player id,
    keeps at most ``n`` candidates per group, so the final ranking per probe
    sees at most ``n × salt_buckets`` rows however many players there are.
    Ties in distance go to the smaller sid.  Probe points are written by hand, so
    they fit into the expression as literals.
    """
    probe_rows = (
        I.probes(spark, data_dir)
        .filter(F.col("kda").isNotNull() & F.col("avg_wards").isNotNull() & F.col("avg_cs_per_min").isNotNull())
        .select("probe_id", *S.KDA3)
        .collect()
    )
    if not probe_rows:
        return spark.createDataFrame([], "probe_id bigint, pos int, sid string, distance double")
    arr = F.col("features")
    candidates = F.array(
        *[
            F.struct(
                F.lit(int(r["probe_id"])).cast("bigint").alias("probe_id"),
                F.sqrt(V.squared_distance(arr, [r[c] for c in S.KDA3])).alias("distance"),
            )
            for r in probe_rows
        ]
    )
    pairs = I.kda3_points(spark, data_dir).select("sid", F.inline(candidates))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("sid"), F.lit(salt_buckets)))
    order = [F.col("distance"), F.col("sid")]
    local = salted.withColumn(
        "r", F.row_number().over(Window.partitionBy("probe_id", "salt").orderBy(*order))
    ).filter(F.col("r") <= n)
    ranked = local.withColumn("pos", F.row_number().over(Window.partitionBy("probe_id").orderBy(*order)))
    return ranked.filter(F.col("pos") <= n).select("probe_id", F.col("pos").cast("int"), "sid", "distance")


def pca_components(points: DataFrame, dims: int = 3) -> P.Components:
    """Principal components of stored mean5 points."""
    return P.pca_fit(points.select(*[F.col("features")[i].alias(c) for i, c in enumerate(S.MEAN5)]), S.MEAN5, dims)


def pca_fit(spark: SparkSession, data_dir: str, dims: int = 3) -> DataFrame:
    """Principal components of the unscaled mean5 features with their variance shares."""
    points = stored(I.mean5_points(spark, data_dir), "mean5")
    return P.components_frame(spark, pca_components(points, dims), PCA_NAMES)


def pca_project(spark: SparkSession, data_dir: str, dims: int = 3) -> DataFrame:
    """Uncentred projections pc1..pc{dims} of every player's mean5 features."""
    points = stored(I.mean5_points(spark, data_dir), "mean5")
    return P.pca_project(points, pca_components(points, dims))


def kmeans_on_pca3(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """k-means on the three-dimensional projections of mean5, computed in the same run."""
    projected = pca_project(spark, data_dir, 3).withColumn("features", F.array("pc1", "pc2", "pc3"))
    model = K.kmeans_fit(projected, k=k, seed=seed, partitions=partitions)
    return K.assign_nearest(projected, K.centres_of(model)).select("sid", "pc1", "pc2", "pc3", "cluster")


def sweep_spaces(spaces: dict, ks=SWEEP_KS, seed: int = 1, partitions: int | None = None, threads: int = 8):
    """(space, k, silhouette, cost) of a k-means fit per space and k.

    ``spaces`` maps a name to (points, dims).  Every point set is persisted
    once; all fits of all spaces are then submitted from one thread pool, so
    Spark interleaves their small jobs and no space waits for the slowest fit
    of another.  Each fit's metrics come from two aggregations over its points.
    """
    prepared = {name: (K.prepare_points(points, partitions=partitions), dims) for name, (points, dims) in spaces.items()}
    try:
        for df, _ in prepared.values():
            df.count()

        def run(task):
            name, k = task
            df, dims = prepared[name]
            model = K.fit_prepared(df, k=k, seed=seed)
            score = K.score_assignment(df, K.centres_of(model), dims)
            return (name, k, score.silhouette, score.cost)

        tasks = [(name, k) for name in spaces for k in ks]
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
            return list(pool.map(run, tasks))
    finally:
        for df, _ in prepared.values():
            df.unpersist()


def sweep(points: DataFrame, ks=SWEEP_KS, seed: int = 1, dims: int = 3, partitions: int | None = None, threads: int = 8):
    """(k, silhouette, cost) of a k-means fit per k on one set of points."""
    return [r[1:] for r in sweep_spaces({"points": (points, dims)}, ks, seed, partitions, threads)]


def sweep_k(spark: SparkSession, data_dir: str, ks=SWEEP_KS, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """Silhouette and cost of k-means for each k on the cohort's kda3 points (no probes)."""
    rows = sweep(I.kda3_points(spark, data_dir), ks, seed, 3, partitions)
    return spark.createDataFrame(rows, "k int, silhouette double, cost double")


def _pca_points(totals, dims_list):
    points = I.points_of_totals(totals, "mean5")
    projected = P.pca_project(points, pca_components(points, max(dims_list)))
    return {d: projected.select("sid", F.array(*[f"pc{i + 1}" for i in range(d)]).alias("features")) for d in dims_list}


def sweep_pca_k(
    spark: SparkSession, data_dir: str, dims=PCA_DIMS, ks=SWEEP_KS, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """Silhouette and cost for each k on each projection width of mean5 (one PCA fit)."""
    totals = stored(I.cohort_totals(spark, data_dir), "totals")
    spaces = {d: (points, d) for d, points in _pca_points(totals, dims).items()}
    rows = sweep_spaces(spaces, ks, seed, partitions)
    return spark.createDataFrame(rows, "dims int, k int, silhouette double, cost double")


def compare_feature_spaces(
    spark: SparkSession, data_dir: str, ks=SWEEP_KS, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """The comparison job: sweeps on pca1, pca2, pca3 and kda3, as (space, k, silhouette, cost)."""
    totals = stored(I.cohort_totals(spark, data_dir), "totals")
    spaces = {f"pca{d}": (points, d) for d, points in _pca_points(totals, PCA_DIMS).items()}
    spaces["kda3"] = (I.points_of_totals(totals, "kda3"), 3)
    rows = sweep_spaces(spaces, ks, seed, partitions)
    return spark.createDataFrame(rows, "space string, k int, silhouette double, cost double")


def feature_scaling_comparison(
    spark: SparkSession, data_dir: str, ks=SWEEP_KS, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """Silhouette and cost per k on the kda3 and mean5 points, unscaled and standardised.

    kda3 mixes a ratio, a per-game count and a rate, so its distances are
    dominated by the widest feature; standardising gives every feature the same
    weight.  The sweep shows whether the separation of play styles holds under
    both.  Rows (space, scaling, k, silhouette, cost) with scaling ``none`` or
    ``standard``; each metric is measured in the space that was clustered.
    """
    spaces = {}
    totals = stored(I.cohort_totals(spark, data_dir), "totals")
    for space in ("kda3", "mean5"):
        points, dims = I.points_of_totals(totals, space), _dims_of(space)
        spaces[(space, "none")] = (points, dims)
        spaces[(space, "standard")] = (P.standardise(points, dims), dims)
    rows = [(space, scaling, k, sil, cost) for (space, scaling), k, sil, cost in sweep_spaces(spaces, ks, seed, partitions)]
    return spark.createDataFrame(rows, "space string, scaling string, k int, silhouette double, cost double")
