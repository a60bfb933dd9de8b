"""The tables of a data folder and the inputs the jobs derive from them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.operators import clustering as K
from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.sources import tables as T


def documents(spark: SparkSession, data_dir: str, game_fields=S.GAME_FIELDS) -> DataFrame:
    """Stored player documents of ``data_dir`` with the declared schema."""
    return T.scan_player_documents(spark, T.table_path(data_dir, "player_docs"), game_fields=game_fields)


def game_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.GAME_ROLE).parquet(T.table_path(data_dir, "game_roles"))


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_probe_players(spark, T.table_path(data_dir, "probe_players"))


def saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_saved_centres(spark, T.table_path(data_dir, "saved_centres"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines, spread over every core when the scan yields too few partitions.

    Parsing JSON costs far more CPU per byte than reading it, and a small export
    file is one scan partition.  Large exports span many files and row groups
    and are read as they are, without the extra exchange.
    """
    lines = T.read_export_lines(spark, T.table_path(data_dir, "doc_exports"))
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def source_version(df: DataFrame) -> str:
    """A fingerprint of the files behind a scan: their names, sizes and modification times."""
    file = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(F.xxhash64(*file).alias("file")).distinct()
    n, total = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{n}:{total}".encode()).hexdigest()[:16]


def cohort_games(spark, data_dir, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    return C.cohort_games(documents(spark, data_dir), update_at, max_rank)


def cohort_totals(spark, data_dir, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK, on_invalid="drop") -> DataFrame:
    docs = documents(spark, data_dir, S.MEASURE_FIELDS) if on_invalid == "drop" else documents(spark, data_dir)
    return FT.cohort_totals(docs, update_at, max_rank, on_invalid)


def kda3_points(spark, data_dir, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    """(sid, features): cohort players with all three kda3 features, no probes."""
    return points_of_space(spark, data_dir, "kda3", update_at, max_rank)


def mean5_points(spark, data_dir, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    """(sid, features): cohort players' mean5 features packed in order."""
    return points_of_space(spark, data_dir, "mean5", update_at, max_rank)


def kda3_with_probes(spark, data_dir, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK, on_invalid="drop") -> DataFrame:
    """kda3 rows of the cohort plus the probe rows, without rows holding a NULL feature."""
    features = FT.player_kda_features(cohort_totals(spark, data_dir, update_at, max_rank, on_invalid))
    return FT.complete_points(FT.append_probe_rows(features, probes(spark, data_dir)))


def points_of_totals(totals: DataFrame, space: str) -> DataFrame:
    """(sid, features) of a feature space, from per-player totals."""
    if space == "kda3":
        return FT.assemble_vector(FT.player_kda_features(totals))
    if space == "mean5":
        return FT.assemble_vector(FT.player_mean_features(totals), S.MEAN5)
    raise ValueError(f"unknown feature space {space!r}")


def points_of_space(spark, data_dir, space: str, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    return points_of_totals(cohort_totals(spark, data_dir, update_at, max_rank), space)


def saved_model(spark, data_dir, model_name: str) -> tuple[str, dict[int, list[float]]]:
    """(space, centres) of one model held as rows in saved_centres; unknown names are an error."""
    rows = saved_centres(spark, data_dir).filter(F.col("model_name") == model_name)
    spaces = [r["space"] for r in rows.select("space").distinct().limit(2).collect()]
    if not spaces:
        raise ValueError(f"unknown model {model_name!r}")
    if len(spaces) > 1:
        raise ValueError(f"model {model_name!r} mixes feature spaces")
    return spaces[0], K.collect_centres(rows)


def saved_model_names(spark, data_dir, space: str | None = None) -> list[str]:
    """Names of the models held in saved_centres (a handful of rows per model)."""
    rows = saved_centres(spark, data_dir)
    if space:
        rows = rows.filter(F.col("space") == space)
    return sorted(r["model_name"] for r in rows.select("model_name").distinct().collect())
