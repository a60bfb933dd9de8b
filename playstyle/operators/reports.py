"""Data-quality and coverage reports over the stored documents.

Each report is a single aggregation (or a filter) over the scan.  Per-document
facts about the nested games list are computed with higher-order array
functions on the document row itself, so no report explodes the games unless it
has to count (player, game) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.operators import cohort as C
from playstyle.operators import features as FT

# A crawl id above this is in milliseconds, not epoch seconds.
EPOCH_SECONDS_LIMIT = 10**11
DEFAULT_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def _games_size() -> Column:
    """Length of the games list, 0 when it is absent."""
    return F.coalesce(F.size("games"), F.lit(0))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _entry_invalid(g: Column) -> Column:
    """A games entry that the feature job rejects (sid is checked per document)."""
    return g.isNull() | g["cs"].isNull() | g["length"].isNull() | (g["length"] <= 0)


def cohort_funnel(docs: DataFrame, update_at: int = C.SNAPSHOT, max_rank: int = C.MAX_RANK) -> DataFrame:
    """Counts from raw documents to clusterable players, in two jobs.

    The document-level counts and the entry counts come from one pass over the
    documents (entries are counted inside each row's games list); the player
    counts need the per-player totals.
    """
    snap = C.snapshot_predicate(update_at)
    game = snap & C.has_games_predicate()
    cohort = game & C.max_rank_predicate(max_rank)
    valid_in_doc = F.when(F.col("sid").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("games", lambda g: ~_entry_invalid(g)))
    )
    first = docs.agg(
        F.count(F.lit(1)).alias("docs"),
        _count_if(snap).alias("snapshot_docs"),
        _count_if(game).alias("game_docs"),
        _count_if(cohort).alias("cohort_docs"),
        F.sum(F.when(cohort, _games_size()).otherwise(F.lit(0))).cast("bigint").alias("entries"),
        F.sum(F.when(cohort, valid_in_doc).otherwise(F.lit(0))).cast("bigint").alias("valid_games"),
    ).first()
    totals = FT.cohort_totals(docs, update_at, max_rank)
    second = totals.agg(
        F.count(F.lit(1)).alias("players"), _count_if(F.col("death_sum") == 0).alias("null_kda_players")
    ).first()
    row = (
        first["docs"],
        first["snapshot_docs"] or 0,
        first["game_docs"] or 0,
        first["cohort_docs"] or 0,
        first["entries"] or 0,
        first["valid_games"] or 0,
        (first["entries"] or 0) - (first["valid_games"] or 0),
        second["players"],
        second["null_kda_players"] or 0,
    )
    schema = ", ".join(
        f"{c} bigint"
        for c in (
            "docs",
            "snapshot_docs",
            "game_docs",
            "cohort_docs",
            "entries",
            "valid_games",
            "invalid_games",
            "players",
            "null_kda_players",
        )
    )
    return docs.sparkSession.createDataFrame([row], schema)


def snapshot_coverage(docs: DataFrame, max_rank: int = C.MAX_RANK) -> DataFrame:
    """Per stored crawl id: documents, distinct players, documents with games, ranked ones, entries."""
    return docs.groupBy("updateAt").agg(
        F.count(F.lit(1)).alias("docs"),
        F.countDistinct("sid").alias("players"),
        _count_if(C.has_games_predicate()).alias("game_docs"),
        _count_if(C.has_games_predicate() & C.max_rank_predicate(max_rank)).alias("ranked_docs"),
        F.sum(_games_size()).cast("bigint").alias("entries"),
    )


def approx_distinct_players_per_snapshot(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stored crawl id: approximate distinct players (HyperLogLog++) and exact documents."""
    return docs.groupBy("updateAt").agg(
        F.approx_count_distinct("sid", rsd).cast("bigint").alias("players"),
        F.count(F.lit(1)).alias("docs"),
    )


def duplicate_documents_report(docs: DataFrame) -> DataFrame:
    """(crawl, player) pairs with several documents: rows, distinct ids and entries."""
    return (
        docs.filter(F.col("sid").isNotNull())
        .groupBy("updateAt", "sid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("doc_id").alias("n_doc_ids"),
            F.sum(_games_size()).cast("bigint").alias("n_entries"),
        )
        .filter(F.col("n_rows") > 1)
    )


def repeated_game_entries(typed_games: DataFrame) -> DataFrame:
    """(player, game) pairs counted more than once among the valid cohort games."""
    return (
        typed_games.filter(F.col("sid").isNotNull() & F.col("gid").isNotNull())
        .groupBy("sid", "gid")
        .agg(F.count(F.lit(1)).alias("n_times"))
        .filter(F.col("n_times") > 1)
    )


def document_validation_report(docs: DataFrame) -> DataFrame:
    """One row per (document, defect) for defects that silently change the job's selection."""
    checks = [
        ("null_sid", F.col("sid").isNull()),
        ("padded_sid", F.col("sid") != F.regexp_replace("sid", r"^\s+|\s+$", "")),
        ("null_rank", F.col("rank").isNull()),
        ("bad_update_at", F.col("updateAt").isNull() | (F.col("updateAt") > F.lit(EPOCH_SECONDS_LIMIT))),
        ("null_games", F.col("games").isNull()),
        ("null_entry", F.coalesce(F.exists("games", lambda g: g.isNull()), F.lit(False))),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return docs.select("doc_id", F.explode(F.array_compact(issues)).alias("issue"))


def approx_feature_quantiles(
    features: DataFrame, probs: Sequence[float] = DEFAULT_PROBS, columns=S.KDA3, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of each feature column, NULLs ignored.

    The columns are stacked into (feature, value) rows and one grouped
    ``percentile_approx`` (a mergeable sketch with partial aggregation) serves
    them all.  A rank error of 1/accuracy of the count is guaranteed.
    """
    stack = "stack({n}, {pairs}) as (feature, value)".format(
        n=len(columns), pairs=", ".join(f"'{c}', cast({c} as double)" for c in columns)
    )
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    names = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    sketch = (
        features.selectExpr(stack)
        .groupBy("feature")
        .agg(F.percentile_approx("value", probs_arr, accuracy).alias("values"))
    )
    # One row per feature column on each side.
    per_feature = names.join(F.broadcast(sketch), "feature", "left")
    return per_feature.select(
        "feature", F.posexplode(probs_arr).alias("pos", "q"), "values"
    ).select("feature", "q", F.element_at("values", F.col("pos") + 1).alias("value"))
