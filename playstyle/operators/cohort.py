"""Cohort selection and flattening of nested match histories.

The document-store match of the clustering job (one exact crawl, a games field,
a ranked player) is a plain conjunction of column predicates, so Catalyst pushes
it into the Parquet scan, where row groups of other crawls are skipped by their
statistics.  The games are then unnested with ``inline``, which keeps the per-row
work inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle import schema as S
from playstyle.functions.measures import cs_per_minute as cs_rate

SNAPSHOT = 1570936560
MAX_RANK = 300
INVALID_REASONS = ("null_sid", "null_game", "null_cs", "null_length", "bad_length")


def snapshot_predicate(update_at: int = SNAPSHOT) -> Column:
    """Equality with one crawl id; a millisecond copy of the same instant never matches."""
    return F.col("updateAt") == F.lit(update_at).cast("bigint")


def has_games_predicate() -> Column:
    """The games field is present: an absent field and an explicit null both fail."""
    return F.col("games").isNotNull()


def max_rank_predicate(max_rank: int = MAX_RANK) -> Column:
    """Rank at most ``max_rank`` (inclusive); a missing rank fails."""
    return F.col("rank").isNotNull() & (F.col("rank") <= F.lit(max_rank))


def filter_snapshot(docs: DataFrame, update_at: int = SNAPSHOT) -> DataFrame:
    """Documents of one exact crawl."""
    return docs.filter(snapshot_predicate(update_at))


def filter_has_games(docs: DataFrame) -> DataFrame:
    """Documents that carry a games list; empty lists pass."""
    return docs.filter(has_games_predicate())


def filter_max_rank(docs: DataFrame, max_rank: int = MAX_RANK) -> DataFrame:
    """Documents ranked at or above the ladder bound."""
    return docs.filter(max_rank_predicate(max_rank))


def select_cohort(docs: DataFrame, update_at: int = SNAPSHOT, max_rank: int = MAX_RANK) -> DataFrame:
    """One crawl's ranked documents that carry games; nothing is de-duplicated."""
    return docs.filter(snapshot_predicate(update_at) & has_games_predicate() & max_rank_predicate(max_rank))


def project_player_fields(cohort: DataFrame) -> DataFrame:
    """Player id, name, rank and the games list (as ``gs``), unchanged."""
    return cohort.select("sid", "sname", "rank", F.col("games").alias("gs"))


def filter_games_array(docs: DataFrame, cond=None, column: str = "games") -> DataFrame:
    """Keep, in order, the entries of each games list for which ``cond(entry)`` is true.

    ``cond`` maps the entry column to a boolean column.  Without a condition the
    list is returned as it is (the optimizer would fold an always-true filter
    anyway), NULL entries included.
    """
    if cond is None:
        return docs
    return docs.withColumn(column, F.filter(F.col(column), cond))


def explode_games(players: DataFrame, column: str = "gs") -> DataFrame:
    """One row per games entry with the player's sid, sname and rank.

    An empty list gives no row; a NULL entry gives one row whose game fields are
    all NULL (``inline`` expands a NULL struct to NULL fields).
    """
    return players.select("sid", "sname", "rank", F.inline(F.col(column)))


def cs_per_minute(games: DataFrame) -> DataFrame:
    """Per-game creep score per minute, exact and rounded half up to 2 places.

    A rate of ten thousand million or more, which only a corrupt game has, is beyond the
    column's type and becomes NULL; the totals count it exactly.
    """
    rate = cs_rate(F.col("cs"), F.col("length")).try_cast("decimal(12,2)")
    return games.select("sid", "gid", "cs", "length", rate.alias("cs_per_min"))


def invalid_reason(fields=S.GAME_FIELDS) -> Column:
    """First reason that makes a flat game row unusable, or NULL for a valid row.

    A NULL entry shows as a row whose game fields are all NULL.  ``fields`` are
    the game fields that were read; whether a row is valid does not depend on
    ``gid`` (a NULL entry also has a NULL ``cs``), so jobs that only aggregate
    may read the games without it.
    """
    null_entry = F.lit(True)
    for f in fields:
        null_entry = null_entry & F.col(f).isNull()
    return (
        F.when(F.col("sid").isNull(), F.lit("null_sid"))
        .when(null_entry, F.lit("null_game"))
        .when(F.col("cs").isNull(), F.lit("null_cs"))
        .when(F.col("length").isNull(), F.lit("null_length"))
        .when(F.col("length") <= 0, F.lit("bad_length"))
    )


def keep_valid(games: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Flat game rows without the invalid ones.

    ``on_invalid='drop'`` leaves them out (:func:`invalid_game_report` lists
    them); ``'error'`` makes the job fail when such a row is evaluated, through
    ``raise_error`` inside the same generated code, without a second pass.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    reason = invalid_reason([f for f in S.GAME_FIELDS if f in games.columns])
    if on_invalid == "error":
        keep = F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid game entry: "), reason))
        )
        return games.filter(keep)
    return games.filter(reason.isNull())


def typed_game_rows(games: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Valid flat games with widened counters and the per-game rate as double.

    Counters that are NULL count as 0 and the game still counts.
    """
    counters = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("kill", "death", "assist", "wards")]
    return keep_valid(games, on_invalid).select(
        "sid",
        F.col("rank").cast("double").alias("rank"),
        "sname",
        "gid",
        *counters,
        cs_rate(F.col("cs"), F.col("length")).cast("double").alias("cs_per_min"),
    )


def valid_game_measures(games: DataFrame, on_invalid: str = "drop", keys=("sid",)) -> DataFrame:
    """Valid flat games reduced to the grouping keys and the exact measures.

    Counters stay integral and the rate stays decimal, so the per-player sums
    are exact and independent of row order.
    """
    return keep_valid(games, on_invalid).select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kill", "death", "assist", "wards")],
        cs_rate(F.col("cs"), F.col("length")).alias("cs_per_min"),
    )


def invalid_game_report(games: DataFrame) -> DataFrame:
    """Every flat game row the feature job rejects, with the first reason that applies."""
    return games.select("sid", "gid", invalid_reason().alias("reason")).filter(F.col("reason").isNotNull())


def cohort_games(docs: DataFrame, update_at: int = SNAPSHOT, max_rank: int = MAX_RANK, cond=None) -> DataFrame:
    """Cohort documents flattened to one row per games entry."""
    cohort = filter_games_array(select_cohort(docs, update_at, max_rank), cond)
    return explode_games(project_player_fields(cohort))
