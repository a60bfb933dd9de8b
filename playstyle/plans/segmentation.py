"""The clustering job and its storage steps.

``segment_players`` runs the whole job: cohort → valid games (the rejected
ones written to a quarantine table) → kda3 features plus probe points → stored
feature table → stored or fitted model → assignments written as Parquet →
silhouette.  The feature table and the model are reused on a rerun only when
their manifests match the parameters; everything is written under one output
folder, by default a fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.operators import clustering as K
from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.operators import store as ST
from playstyle.plans import exports as EX
from playstyle.plans import inputs as I
from playstyle.plans import models as M
from playstyle.session import run_dir


def build_points(
    spark: SparkSession, data_dir: str, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK, on_invalid: str = "drop"
) -> DataFrame:
    """(sid, features) of the cohort's complete kda3 rows and the probe points."""
    points = I.kda3_with_probes(spark, data_dir, update_at, max_rank, on_invalid)
    return points.select("sid", F.array(*[F.col(c) for c in S.KDA3]).alias("features"))


def feature_params(docs, probes, update_at, max_rank, on_invalid, source_version) -> dict:
    """The parameters a stored feature table must match to be reused."""
    if source_version is None:
        source_version = I.source_version(docs) + "/" + I.source_version(probes)
    return {
        "update_at": int(update_at),
        "max_rank": int(max_rank),
        "on_invalid": on_invalid,
        "probes": True,
        "source_version": source_version,
    }


def features_read_or_build(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    source_version: str | None = None,
    update_at=C.SNAPSHOT,
    max_rank=C.MAX_RANK,
    on_invalid: str = "drop",
) -> DataFrame:
    """The stored feature table at ``path`` when valid for these parameters, else a new one."""
    path = path or f"{run_dir(spark, 'features')}"
    params = feature_params(I.documents(spark, data_dir), I.probes(spark, data_dir), update_at, max_rank, on_invalid, source_version)
    table, _ = ST.features_read_or_build(
        spark, path, params, lambda: build_points(spark, data_dir, update_at, max_rank, on_invalid)
    )
    return table


def model_load_or_fit(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    features_path: str | None = None,
    k: int = 4,
    seed: int = 1,
    source_version: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Centres (with sizes) of the stored model when it matches the features and k, else of a new fit."""
    path = path or run_dir(spark, "model_load_or_fit")
    # Beside the model, so that a second call with the same path finds both.
    features_path = features_path or f"{path.rstrip('/')}_features"
    params = feature_params(I.documents(spark, data_dir), I.probes(spark, data_dir), C.SNAPSHOT, C.MAX_RANK, "drop", source_version)
    table, manifest = ST.features_read_or_build(spark, features_path, params, lambda: build_points(spark, data_dir))
    centres, _ = ST.model_load_or_fit(spark, path, table, manifest, k, seed, partitions)
    return K.centres_with_sizes(table, centres)


def segment_documents(
    docs: DataFrame,
    probes: DataFrame,
    out_dir: str,
    k: int = 4,
    seed: int = 1,
    update_at=C.SNAPSHOT,
    max_rank=C.MAX_RANK,
    on_invalid: str = "drop",
    source_version: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The clustering job over player documents of any source; see :func:`segment_players`.

    Features stored under ``out_dir`` are used again when ``source_version`` and the
    parameters are theirs.  By default the version is that of the files behind ``docs``
    and ``probes``; documents that do not come from files need one of their own.
    """
    spark = docs.sparkSession
    params = feature_params(docs, probes, update_at, max_rank, on_invalid, source_version)
    # The quarantine and the features come from the same games, so these are read once.
    games = C.cohort_games(docs, update_at, max_rank).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if on_invalid == "drop":
            C.invalid_game_report(games).write.mode("overwrite").parquet(f"{out_dir}/quarantine")

        def build() -> DataFrame:
            totals = FT.player_totals(C.valid_game_measures(games, on_invalid))
            return FT.assemble_vector(FT.append_probe_rows(FT.player_kda_features(totals), probes))

        table, manifest = ST.features_read_or_build(spark, f"{out_dir}/features", params, build)
    finally:
        games.unpersist()
    centres, _ = ST.model_load_or_fit(spark, f"{out_dir}/model", table, manifest, k, seed, partitions)
    stored = score_stored(table, centres, f"{out_dir}/assignments")
    return stored.select("sid", *[F.col("features")[i].alias(c) for i, c in enumerate(S.KDA3)], F.col("prediction").alias("cluster"), "silhouette")


def score_stored(table: DataFrame, centres: dict, path: str) -> DataFrame:
    """Write the feature table's assignments to ``path`` and return them with their silhouette."""
    ST.write_assignments(K.assign_nearest(table, centres, out="prediction").select("sid", "features", "prediction"), path)
    stored = ST.scan_assignments(table.sparkSession, path)
    return stored.select("*", K.silhouette_literal(stored, 3, cluster="prediction"))


def segment_players(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """The clustering job; returns (sid, kda, avg_wards, avg_cs_per_min, cluster, silhouette).

    Writes under ``out_dir``: ``quarantine`` (rejected games, when
    ``on_invalid='drop'``), ``features`` (with manifest), ``model`` (MLlib
    pipeline and centres, with manifest) and ``assignments`` (sid, features,
    prediction).  With ``on_invalid='error'`` any rejected game fails the run.
    ``options`` are those of :func:`segment_documents`.
    """
    out_dir = out_dir or run_dir(spark, "segment_players")
    return segment_documents(I.documents(spark, data_dir), I.probes(spark, data_dir), out_dir, **options)


def segment_players_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """The clustering job straight from raw exports.

    Writes what :func:`segment_players` writes, and the parsed documents and rejected
    lines under ``out_dir/exports``.
    """
    out_dir = out_dir or run_dir(spark, "segment_exports")
    docs = EX.stored_documents(spark, data_dir, f"{out_dir}/exports")
    return segment_documents(docs, I.probes(spark, data_dir), out_dir, **options)


def rescore_stored_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the feature table that :func:`segment_players` stored under ``out_dir`` with the model stored there.

    Returns (sid, features, prediction, silhouette) and replaces the stored assignments.
    Nothing is fitted and no document is read.  A missing or partly written table or
    model is an error.  Without ``out_dir`` the clustering job is run first to store them.
    """
    if out_dir is None:
        out_dir = run_dir(spark, "segment_players")
        segment_players(spark, data_dir, out_dir)
    if ST.read_manifest(spark, f"{out_dir}/features") is None:
        raise FileNotFoundError(f"no complete feature table at {out_dir}/features")
    centres = ST.load_centres(spark, f"{out_dir}/model")
    return score_stored(ST.scan_feature_table(spark, f"{out_dir}/features"), centres, f"{out_dir}/assignments")


def inspect_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters=None,
    assignments_path: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Stored assignments read back in a separate step, as plot-ready points split by cluster.

    Without ``assignments_path`` the clustering job is run first to store them.
    The points are written partitioned by cluster and returned from there.
    """
    if assignments_path is None:
        out_dir = run_dir(spark, "segment_players")
        segment_players(spark, data_dir, out_dir)
        assignments_path = f"{out_dir}/assignments"
    points = M.points_by_cluster(ST.scan_assignments(spark, assignments_path), clusters)
    out_path = out_path or f"{assignments_path}_points"
    ST.write_points_by_cluster(points, out_path)
    return spark.read.schema(points.schema).parquet(out_path).select(
        F.col("prediction").cast("int").alias("prediction"), "sid", "x", "y", "z"
    )


def write_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the feature table, write it to ``path`` (replacing it) and read it back."""
    path = path or run_dir(spark, "features")
    ST.write_feature_table(build_points(spark, data_dir), path)
    return ST.scan_feature_table(spark, path)


def scan_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read a stored feature table by position; without a path one is written first."""
    if path is None:
        path = run_dir(spark, "features")
        ST.write_feature_table(
            build_points(spark, data_dir).withColumnsRenamed({"sid": "player", "features": "vector"}), path
        )
    return ST.scan_feature_table(spark, path)


def save_model(spark: SparkSession, data_dir: str, model_name: str = M.DEFAULT_MODEL, path: str | None = None) -> DataFrame:
    """Store a model held as rows in saved_centres at ``path`` and return it read back."""
    path = path or run_dir(spark, "model")
    space, centres = I.saved_model(spark, data_dir, model_name)
    ST.save_centres(spark, centres, path, {"model_name": model_name, "space": space})
    return spark.read.parquet(path).select("cluster", "centre")


def load_model(spark: SparkSession, data_dir: str, model_name: str = M.DEFAULT_MODEL, path: str | None = None) -> DataFrame:
    """Centres of a stored model; without a path the model is stored first."""
    if path is None:
        path = run_dir(spark, "model")
        space, centres = I.saved_model(spark, data_dir, model_name)
        ST.save_centres(spark, centres, path, {"model_name": model_name, "space": space})
    return K.centres_frame(spark, ST.load_centres(spark, path))


def write_assignments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the scored points (sid, features, prediction) to ``path`` and read them back."""
    path = path or run_dir(spark, "assignments")
    ST.write_assignments(M.project_assignments(spark, data_dir), path)
    return ST.scan_assignments(spark, path)


def scan_assignments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read stored assignments; without a path they are written first."""
    if path is None:
        return write_assignments(spark, data_dir)
    return ST.scan_assignments(spark, path)
