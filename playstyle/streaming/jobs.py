"""Streaming versions of the ingest and feature jobs.

Each job takes a streaming DataFrame (documents or export lines arriving as
files), applies the same column logic as the batch job, and keeps its result in
tables under ``out_dir`` with the checkpoint under ``checkpoint_dir``:

* :func:`start_export_ingest` parses export lines and appends accepted
  documents and rejected lines to two tables, each micro-batch once;
* :func:`start_cohort_totals` keeps the per-player totals of one crawl's cohort
  and quarantines its invalid games;
* :func:`start_snapshot_features` keeps exact sums per (crawl, player) over all
  crawls and derives the kda3 features from them;
* :func:`start_crawl_sketches` appends a sketch of each crawl's players;
* :func:`start_games_with_roles` keeps each player's games with their roles, from
  two inputs that do not wait for each other;
* :func:`start_ladder_stays` keeps the stays of players in the top ranks.

The totals, features and stays are Structured Streaming state (partially aggregated before the
shuffle, so a player holding a large share of the rows adds one state update
per partition and batch, not one per row).  No watermark is set: a crawl is
never closed, so a document that arrives after documents of later crawls still
counts in its own crawl.  State grows with the number of distinct keys
(players, or crawls × players), not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playstyle import schema as S
from playstyle.functions.measures import crawl_seconds
from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.operators import histories
from playstyle.operators import sketches as SE
from playstyle.sources import exports as X
from playstyle.streaming import sinks as SK


def _start(df: DataFrame, writer, table: str, checkpoint: str, mode: str, name: str, available_now: bool) -> StreamingQuery:
    SK.refuse_other_batches(df.sparkSession, table, checkpoint)
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_export_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving export lines; append documents to ``out_dir/documents`` and
    rejected lines to ``out_dir/quarantine``.  Lines are not merged across
    batches: a line repeated under a new ``line_id`` is a new document."""
    parsed = X.parse_export_lines(lines)
    writer = SK.split_writer(
        {
            "documents": (f"{out_dir}/documents", X.accepted_documents),
            "quarantine": (f"{out_dir}/quarantine", X.rejected_lines),
        }
    )
    return _start(parsed, writer, f"{out_dir}/documents", f"{checkpoint_dir}/ingest", "append", "export_ingest", available_now)


def start_cohort_totals(
    docs: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    update_at: int = C.SNAPSHOT,
    max_rank: int = C.MAX_RANK,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the cohort's per-player totals in ``out_dir/totals`` (updatable) and
    append its invalid games to ``out_dir/quarantine``."""
    games = C.cohort_games(docs, update_at, max_rank)
    totals = FT.player_totals(C.valid_game_measures(games))
    rejected = C.invalid_game_report(games)
    return [
        _start(totals, SK.batch_writer(f"{out_dir}/totals"), f"{out_dir}/totals", f"{checkpoint_dir}/totals", "update",
               "cohort_totals", available_now),
        _start(rejected, SK.batch_writer(f"{out_dir}/quarantine"), f"{out_dir}/quarantine", f"{checkpoint_dir}/quarantine", "append",
               "cohort_quarantine", available_now),
    ]


SNAPSHOT_KEYS = ("updateAt", "sid")
SUM_COLUMNS = ("kill_sum", "death_sum", "assist_sum", "wards_sum", "rate_sum")


def features_beside_sums(sums: DataFrame) -> DataFrame:
    """Sums per (crawl, player) with the kda3 features derived from them.

    The sums are kept in the table so that it stays exact and can be merged or
    re-derived; the features follow the batch job's formulas.
    """
    features = FT.player_kda_features(sums, keys=(*SNAPSHOT_KEYS, *SUM_COLUMNS), with_count=True)
    return features.select(*SNAPSHOT_KEYS, "n_games", "kda", "avg_wards", "avg_cs_per_min", *SUM_COLUMNS)


def start_snapshot_features(
    docs: DataFrame, out_dir: str, checkpoint_dir: str, max_rank: int = C.MAX_RANK, available_now: bool = True
) -> StreamingQuery:
    """Keep kda3 features and their exact sums per (crawl, player) in ``out_dir/features``."""
    sums = FT.totals_per_snapshot(docs, max_rank)
    writer = SK.batch_writer(f"{out_dir}/features", features_beside_sums)
    return _start(sums, writer, f"{out_dir}/features", f"{checkpoint_dir}/features", "update", "snapshot_features", available_now)


def start_crawl_sketches(docs: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a sketch of the players of each crawl in a batch to ``out_dir/sketches``."""
    writer = SK.batch_writer(f"{out_dir}/sketches", SE.crawl_sketches)
    seen = docs.select("updateAt", "sid")
    return _start(seen, writer, f"{out_dir}/sketches", f"{checkpoint_dir}/sketches", "append", "crawl_sketches", available_now)


def start_games_with_roles(
    docs: DataFrame, roles: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each player's games with their roles in ``out_dir/games``, which :func:`games_table` reads.

    Both inputs become rows of one stream, so a role may come before or after its game and
    neither input needs a watermark.  The stream itself keeps no state, since it would hold
    every game of every player in the executors' memory: a batch writes the latest entry and
    the latest role that it brings for each (player, game), and the greatest over all batches count.
    """
    known = roles.filter(F.col("role").isNotNull() & F.col("sid").isNotNull() & F.col("gid").isNotNull())
    both = histories.listed_games(docs).unionByName(known.select("sid", "gid", "role_id", "role"), allowMissingColumns=True)
    writer = SK.batch_writer(f"{out_dir}/games", _latest_of_batch)
    return _start(both, writer, f"{out_dir}/games", f"{checkpoint_dir}/games", "append", "games_with_roles", available_now)


def _latest_of_batch(batch: DataFrame) -> DataFrame:
    """(sid, gid, entry, known) with the latest entry and the latest role of each player and game, NULL if there is none."""
    known = F.max(F.when(F.col("role").isNotNull(), F.struct("role_id", "role")))
    # Dealt first, so that only what a task receives is sorted.
    return batch.repartition("sid", "gid").groupBy("sid", "gid").agg(histories.latest_entry().alias("entry"), known.alias("known"))


def games_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table kept by :func:`start_games_with_roles`: one row per player and game."""
    rows = SK.table_with_batches(spark, f"{out_dir}/games", S.GAME_AND_ROLE_UPDATE)
    # The rows of a single batch differ in player and game already.
    if len(rows.select(SK.BATCH_COLUMN).distinct().take(2)) > 1:
        rows = rows.repartition("sid", "gid").groupBy("sid", "gid").agg(F.max("entry").alias("entry"), F.max("known").alias("known"))
    counters = [F.col(f"entry.{f}").alias(f) for f in S.MEASURE_FIELDS]
    return rows.filter(F.col("entry").isNotNull()).select("sid", "gid", F.col("known.role").alias("role"), *counters)


def _best_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rank of each (sid, crawl) of a batch, so that a frequent player sends few rows on."""
    for batch in batches:
        best = pa.Table.from_batches([batch]).group_by(["sid", "crawl"]).aggregate([("rank", "min")])
        yield from best.select(["sid", "crawl", "rank_min"]).rename_columns(["sid", "crawl", "rank"]).to_batches()


def ladder_stays(ranks: dict[int, int], max_rank: int) -> list[tuple]:
    """(entered, last_crawl, n_crawls, best_rank, left_at) of each stay in the top ranks, from rank by crawl."""
    stays, current = [], None
    for crawl in sorted(ranks):
        rank = ranks[crawl]
        if rank <= max_rank:
            entered, _, n, best, _ = current or (crawl, crawl, 0, rank, None)
            current = (entered, crawl, n + 1, min(best, rank), None)
        elif current:
            stays.append((*current[:4], crawl))
            current = None
    return [*stays, current] if current else stays


def start_ladder_stays(
    docs: DataFrame, out_dir: str, checkpoint_dir: str, max_rank: int = C.MAX_RANK, available_now: bool = True
) -> StreamingQuery:
    """Keep the stays of players up to ``max_rank`` in ``out_dir/stays`` (updatable).

    The state of a player is the best rank in each of their crawls.  Every batch that
    changes it writes all stays of that player anew, or one row without a stay, which
    replaces what earlier batches wrote.
    """

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranks = dict(zip(*state.get, strict=True)) if state.exists else {}
        before = dict(ranks)
        for batch in batches:
            for crawl, rank in zip(batch["crawl"].tolist(), batch["rank"].tolist(), strict=True):
                ranks[crawl] = min(rank, ranks.get(crawl, rank))
        if ranks != before:
            state.update((list(ranks), list(ranks.values())))
            rows = [(*key, *stay) for stay in ladder_stays(ranks, max_rank)] or [(*key, *[None] * 5)]
            yield pd.DataFrame(rows, columns=S.LADDER_STAY.fieldNames(), dtype=object)

    seen = docs.select("sid", crawl_seconds(F.col("updateAt")).alias("crawl"), "rank").dropna()
    players = seen.mapInArrow(_best_ranks, seen.schema).groupBy("sid")
    stays = players.applyInPandasWithState(follow, S.LADDER_STAY, "crawls array<long>, ranks array<int>", "update", GroupStateTimeout.NoTimeout)
    return _start(stays, SK.batch_writer(f"{out_dir}/stays"), f"{out_dir}/stays", f"{checkpoint_dir}/stays", "update", "ladder_stays", available_now)
