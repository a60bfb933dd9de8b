"""Streaming jobs over the crawl tables: run until the input is drained, then
return the tables they keep.

Each function starts the stream with an ``availableNow`` trigger, which
processes every file present at start in bounded micro-batches and stops.  A
second call with the same ``out_dir`` and ``checkpoint_dir`` resumes from the
checkpoint and processes only files that arrived since, so rows are neither
lost nor counted twice across restarts.  For a long-running service use the
``playstyle.streaming.jobs`` starters with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.operators import cohort as C
from playstyle.operators import sketches as SE
from playstyle.sources.tables import table_path
from playstyle.session import run_dir
from playstyle.streaming import jobs as J
from playstyle.streaming import sinks as SK

TOTALS_COLUMNS = ("sid", "kill_sum", "death_sum", "assist_sum", "wards_sum", "rate_sum", "n_games")
FEATURE_COLUMNS = ("updateAt", "sid", "n_games", "kda", "avg_wards", "avg_cs_per_min")


#: Input of a micro-batch in bytes: enough to occupy a cluster, little enough to redo after a failure.
BATCH_BYTES = 64 << 30


def stream_path(data_dir: str, name: str) -> str:
    """Glob matching exactly the table ``name``, whether it is one Parquet file or a folder of them.

    The file stream source lists the matches and, for a folder, the files inside;
    a glob also spares it from treating a single file as a folder.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) as a stream, oldest first,
    about ``max_bytes_per_trigger`` per micro-batch, with a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = run_dir(spark, name) if out_dir is None or checkpoint_dir is None else None
    return out_dir or f"{base}/out", checkpoint_dir or f"{base}/checkpoint"


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest export lines as they arrive: parsed documents appended to a table,
    rejected lines to a quarantine, each line once across restarts.  Returns the
    documents table."""
    out, ckpt = _dirs(spark, "stream_export_ingest", out_dir, checkpoint_dir)
    lines = file_stream(spark, source or stream_path(data_dir, "doc_exports"), S.EXPORT_LINES, max_bytes_per_trigger)
    _run(J.start_export_ingest(lines, out, ckpt))
    return export_documents(spark, out)


def export_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents table kept by :func:`stream_export_ingest`."""
    return SK.append_table(spark, f"{out_dir}/documents", S.EXPORT_DOCUMENT)


def export_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of rejected lines kept by :func:`stream_export_ingest`."""
    return SK.append_table(spark, f"{out_dir}/quarantine", S.EXPORT_REJECT)


def stream_cohort_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    update_at: int = C.SNAPSHOT,
    max_rank: int = C.MAX_RANK,
) -> DataFrame:
    """Keep the cohort's per-player totals while documents arrive; returns the
    current totals (one row per player)."""
    out, ckpt = _dirs(spark, "stream_cohort_totals", out_dir, checkpoint_dir)
    docs = file_stream(spark, source or stream_path(data_dir, "player_docs"), S.DOCUMENT, max_bytes_per_trigger)
    _run(J.start_cohort_totals(docs, out, ckpt, update_at, max_rank))
    return cohort_totals_table(spark, out)


def cohort_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return SK.current_rows(spark, f"{out_dir}/totals", S.PLAYER_TOTALS, ["sid"]).select(*TOTALS_COLUMNS)


def cohort_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return SK.append_table(spark, f"{out_dir}/quarantine", S.REJECTED_GAME)


def stream_snapshot_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    max_rank: int = C.MAX_RANK,
) -> DataFrame:
    """Keep kda3 features per (crawl, player) while documents arrive, late ones
    included; returns the current feature table."""
    out, ckpt = _dirs(spark, "stream_snapshot_features", out_dir, checkpoint_dir)
    schema = S.document_schema(S.MEASURE_FIELDS)
    docs = file_stream(spark, source or stream_path(data_dir, "player_docs"), schema, max_bytes_per_trigger)
    _run(J.start_snapshot_features(docs, out, ckpt, max_rank))
    return snapshot_features_table(spark, out)


def snapshot_features_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = SK.current_rows(spark, f"{out_dir}/features", S.SNAPSHOT_FEATURES, list(J.SNAPSHOT_KEYS))
    return rows.select(*FEATURE_COLUMNS)


def players_over_any_crawls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """The number of different players over every span of crawls, within 5 %.

    Documents are read once, into a small sketch per crawl under ``out_dir``.  A later call
    with the same folders reads only the files that arrived since, whichever crawls they
    hold, and answers all spans from the sketches.
    """
    out, ckpt = _dirs(spark, "players_over_any_crawls", out_dir, checkpoint_dir)
    schema = S.document_schema(("gid",))
    docs = file_stream(spark, source or stream_path(data_dir, "player_docs"), schema, max_bytes_per_trigger)
    _run(J.start_crawl_sketches(docs, out, ckpt))
    return SE.players_over_spans(SK.append_table(spark, f"{out}/sketches", S.CRAWL_SKETCH))


def stream_games_with_roles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    role_source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Keep each player's games, with the role played, while documents and roles arrive
    from two inputs in any order; returns the current table (one row per player and game)."""
    out, ckpt = _dirs(spark, "stream_games_with_roles", out_dir, checkpoint_dir)
    docs = file_stream(spark, source or stream_path(data_dir, "player_docs"), S.DOCUMENT, max_bytes_per_trigger)
    roles = file_stream(spark, role_source or stream_path(data_dir, "game_roles"), S.GAME_ROLE, max_bytes_per_trigger)
    _run(J.start_games_with_roles(docs, roles, out, ckpt))
    return J.games_table(spark, out)


def stream_ladder_stays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    source: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    max_rank: int = C.MAX_RANK,
) -> DataFrame:
    """Keep who stayed when in the ranks up to ``max_rank`` while crawls arrive late and out
    of order; returns the current stays.  A crawl without the player does not end a stay."""
    out, ckpt = _dirs(spark, "stream_ladder_stays", out_dir, checkpoint_dir)
    schema = S.document_schema(("gid",))
    docs = file_stream(spark, source or stream_path(data_dir, "player_docs"), schema, max_bytes_per_trigger)
    _run(J.start_ladder_stays(docs, out, ckpt, max_rank))
    return SK.latest_groups(spark, f"{out}/stays", S.LADDER_STAY, ["sid"]).filter(F.col("entered").isNotNull())
