"""Per-player feature tables.

``player_totals`` is the one keyed aggregation of the job.  It runs as a partial
aggregation inside each scan task followed by one exchange on the key, so a
player holding a large share of all games (a crawler favourite, a re-crawled
top player) reaches the exchange as one partial row per task, not as its games.
Sums stay exact (integers and two-place decimals) and the feature tables are
derived from them with scalar expressions, so they need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.functions.measures import kda_ratio as kda_expr
from playstyle.functions.measures import mean_of
from playstyle.operators import cohort as C

TOTAL_COLUMNS = ("kill_sum", "death_sum", "assist_sum", "wards_sum", "rate_sum", "n_games")


def totals_aggregates():
    """The exact sums and count shared by every feature table."""
    return [
        F.sum("kill").alias("kill_sum"),
        F.sum("death").alias("death_sum"),
        F.sum("assist").alias("assist_sum"),
        F.sum("wards").alias("wards_sum"),
        F.sum("cs_per_min").cast(S.RATE_SUM).alias("rate_sum"),
        F.count(F.lit(1)).alias("n_games"),
    ]


def player_totals(measures: DataFrame, keys=("sid",)) -> DataFrame:
    """Per-key sums of the four counters and the rates, and the game count.

    ``measures`` holds valid games as :func:`playstyle.operators.cohort.valid_game_measures`
    gives them.  Keys compare exactly: padded or re-cased ids stay apart.
    """
    return measures.groupBy(*keys).agg(*totals_aggregates())


def add_totals(totals: DataFrame, keys=("sid",)) -> DataFrame:
    """Totals of finer keys added up to totals per ``keys``."""
    sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in TOTAL_COLUMNS]
    return totals.groupBy(*keys).agg(*sums)


def mean_rate(totals: DataFrame):
    """Mean of the rounded per-game rates, divided exactly in decimal, then as double."""
    return (F.col("rate_sum") / F.col("n_games").cast("decimal(20,0)")).cast("double")


def player_mean_features(totals: DataFrame, keys=("sid",)) -> DataFrame:
    """The mean5 table: per-game means of kills, deaths, assists, wards and cs/min."""
    n = F.col("n_games")
    return totals.select(
        *keys,
        mean_of(F.col("kill_sum"), n).alias("avg_kill"),
        mean_of(F.col("death_sum"), n).alias("avg_death"),
        mean_of(F.col("assist_sum"), n).alias("avg_assist"),
        mean_of(F.col("wards_sum"), n).alias("avg_wards"),
        mean_rate(totals).alias("avg_cs_per_min"),
    )


def player_kda_features(totals: DataFrame, keys=("sid",), with_count: bool = False) -> DataFrame:
    """The kda3 table: KDA as a ratio of sums, mean wards, mean cs/min.

    KDA is NULL for a player who never died; the player keeps the row.
    """
    extra = [F.col("n_games")] if with_count else []
    return totals.select(
        *keys,
        *extra,
        kda_expr(F.col("kill_sum"), F.col("assist_sum"), F.col("death_sum")).alias("kda"),
        mean_of(F.col("wards_sum"), F.col("n_games")).alias("avg_wards"),
        mean_rate(totals).alias("avg_cs_per_min"),
    )


def kda_ratio(totals: DataFrame) -> DataFrame:
    """Kills, assists, deaths and their ratio per player; NULL ratio for zero deaths."""
    return totals.select(
        "sid",
        F.col("kill_sum").alias("kills"),
        F.col("assist_sum").alias("assists"),
        F.col("death_sum").alias("deaths"),
        kda_expr(F.col("kill_sum"), F.col("assist_sum"), F.col("death_sum")).alias("kda"),
    )


def null_kda_players(totals: DataFrame) -> DataFrame:
    """Players who never died in the cohort: kept in the tables, left out of clustering."""
    return totals.filter(F.col("death_sum") == 0).select("sid", "n_games", "kill_sum", "assist_sum")


def complete_points(features: DataFrame, columns=S.KDA3) -> DataFrame:
    """Rows whose feature columns are all non-NULL: the points k-means can take."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def assemble_vector(features: DataFrame, columns=S.KDA3, out: str = "features", keep=("sid",)) -> DataFrame:
    """Pack the ordered feature columns of each complete row into one dense array."""
    return complete_points(features, columns).select(
        *keep, F.array(*[F.col(c).cast("double") for c in columns]).alias(out)
    )


def literal_probe_rows(probes: DataFrame) -> DataFrame:
    """Hand-written probe points shaped like the kda3 table (probe_id dropped)."""
    return probes.select("sid", *S.KDA3)


def append_probe_rows(features: DataFrame, probes: DataFrame) -> DataFrame:
    """The kda3 table plus the probe points, keeping every repeat (UNION ALL)."""
    return features.select("sid", *S.KDA3).unionByName(literal_probe_rows(probes))


def cohort_totals(
    docs: DataFrame, update_at: int = C.SNAPSHOT, max_rank: int = C.MAX_RANK, on_invalid: str = "drop"
) -> DataFrame:
    """Per-player totals of the cohort's valid games, from documents."""
    games = C.cohort_games(docs, update_at, max_rank)
    return player_totals(C.valid_game_measures(games, on_invalid))


def cohort_kda_features(
    docs: DataFrame, update_at: int = C.SNAPSHOT, max_rank: int = C.MAX_RANK, on_invalid: str = "drop"
) -> DataFrame:
    """The cohort's kda3 table, from documents."""
    return player_kda_features(cohort_totals(docs, update_at, max_rank, on_invalid))


def totals_per_snapshot(docs: DataFrame, max_rank: int = C.MAX_RANK) -> DataFrame:
    """Totals per (crawl, player) of the valid games of ranked documents."""
    ranked = docs.filter(C.has_games_predicate() & C.max_rank_predicate(max_rank))
    games = ranked.select("updateAt", "sid", "sname", "rank", F.inline("games"))
    return player_totals(C.valid_game_measures(games, keys=("updateAt", "sid")), keys=("updateAt", "sid"))


def features_per_snapshot(docs: DataFrame, max_rank: int = C.MAX_RANK) -> DataFrame:
    """kda3 features per (crawl, player) over every crawl at once.

    The crawl filter is dropped and ``updateAt`` joins the key; one aggregation
    serves all crawls instead of one job per crawl.
    """
    return player_kda_features(totals_per_snapshot(docs, max_rank), keys=("updateAt", "sid"), with_count=True)
