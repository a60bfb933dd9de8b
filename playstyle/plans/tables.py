"""Jobs over the stored documents: cohort selection, flat games, features and reports.

Each job takes the session and a data folder holding the tables, plus the
parameters of its step, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.operators import reports as R
from playstyle.plans import inputs as I
from playstyle.session import run_dir, stored


def scan_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents as the source of the clustering job (the store id is dropped)."""
    return I.documents(spark, data_dir).drop("doc_id")


def select_cohort(spark: SparkSession, data_dir: str, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    return C.select_cohort(I.documents(spark, data_dir), update_at, max_rank)


def filter_snapshot(spark: SparkSession, data_dir: str, update_at=C.SNAPSHOT) -> DataFrame:
    return C.filter_snapshot(I.documents(spark, data_dir), update_at)


def filter_has_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_has_games(I.documents(spark, data_dir))


def filter_max_rank(spark: SparkSession, data_dir: str, max_rank=C.MAX_RANK) -> DataFrame:
    return C.filter_max_rank(I.documents(spark, data_dir), max_rank)


def project_player_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.project_player_fields(select_cohort(spark, data_dir))


def filter_games_array(spark: SparkSession, data_dir: str, cond=None) -> DataFrame:
    return C.filter_games_array(I.documents(spark, data_dir), cond)


def explode_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cohort_games(spark, data_dir)


def cs_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cs_per_minute(I.cohort_games(spark, data_dir))


def typed_game_rows(
    spark: SparkSession, data_dir: str, on_invalid: str = "drop", quarantine_path: str | None = None
) -> DataFrame:
    """Valid cohort games; the others are written to ``quarantine_path`` (by default a fresh folder) or fail the run.

    The flat games are stored first, so that the documents are read once for both.
    """
    games = I.cohort_games(spark, data_dir)
    if on_invalid == "drop":
        games = stored(games, "cohort_games")
        C.invalid_game_report(games).write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "quarantine"))
    return C.typed_game_rows(games, on_invalid)


def invalid_game_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected cohort games with reasons, written to ``quarantine_path`` (by default a fresh folder) and read back."""
    report = C.invalid_game_report(I.cohort_games(spark, data_dir))
    quarantine_path = quarantine_path or run_dir(spark, "quarantine")
    report.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cohort_totals(spark, data_dir)


def player_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.player_mean_features(I.cohort_totals(spark, data_dir))


def player_kda_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.player_kda_features(I.cohort_totals(spark, data_dir))


def kda_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.kda_ratio(I.cohort_totals(spark, data_dir))


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.kda3_points(spark, data_dir)


def literal_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.literal_probe_rows(I.probes(spark, data_dir))


def append_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.append_probe_rows(player_kda_features(spark, data_dir), I.probes(spark, data_dir))


def null_kda_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.null_kda_players(I.cohort_totals(spark, data_dir))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kda3 vector split into x, y and z."""
    arr = F.col("features")
    return I.kda3_points(spark, data_dir).select("sid", arr[0].alias("x"), arr[1].alias("y"), arr[2].alias("z"))


def features_per_snapshot(spark: SparkSession, data_dir: str, max_rank=C.MAX_RANK) -> DataFrame:
    return FT.features_per_snapshot(I.documents(spark, data_dir, S.MEASURE_FIELDS), max_rank)


def cohort_funnel(spark: SparkSession, data_dir: str, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK) -> DataFrame:
    return R.cohort_funnel(I.documents(spark, data_dir, S.MEASURE_FIELDS), update_at, max_rank)


def snapshot_coverage(spark: SparkSession, data_dir: str, max_rank=C.MAX_RANK) -> DataFrame:
    docs = I.documents(spark, data_dir, game_fields=("cs",))
    return R.snapshot_coverage(docs, max_rank)


def approx_distinct_players_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_players_per_snapshot(I.documents(spark, data_dir))


def duplicate_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = I.documents(spark, data_dir, game_fields=("cs",))
    return R.duplicate_documents_report(docs)


def repeated_game_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repeated_game_entries(C.typed_game_rows(I.cohort_games(spark, data_dir)))


def document_validation_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Document defects, written to ``report_path`` (by default a fresh folder) and read back."""
    # A NULL entry is visible from any one leaf of the game struct; read only cs.
    report = R.document_validation_report(I.documents(spark, data_dir, game_fields=("cs",)))
    report_path = report_path or run_dir(spark, "validation")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, probs=R.DEFAULT_PROBS) -> DataFrame:
    return R.approx_feature_quantiles(player_kda_features(spark, data_dir), probs, S.KDA3)
