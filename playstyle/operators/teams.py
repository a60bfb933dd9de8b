"""Sets of players who share games, found among the company of one player at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOUND = pa.schema([("players", pa.list_(pa.string())), ("n_games", pa.int64()), ("complete", pa.bool_())])


def _regular_company(games: list[list[str]], min_games: int) -> Iterator[tuple[list[str], int]]:
    """Each set of players who share at least ``min_games`` of ``games`` with nobody else in all of these, and their number.

    A set is narrowed to the games of one more player and completed with everybody who is
    in all of them.  If that brings in somebody who sorts before the added player, the same set
    is reached through that one, so it is left here and no found set has to be remembered.
    """
    met = Counter(player for game in games for player in game)
    regular = sorted(player for player, n in met.items() if n >= min_games)
    number = {player: i for i, player in enumerate(regular)}
    present = [[number[player] for player in game if player in number] for game in games]
    todo = [(range(len(games)), frozenset(), 0)]
    while todo:
        shared, players, added = todo.pop()
        seen = defaultdict(list)
        for game in shared:
            for player in present[game]:
                seen[player].append(game)
        always = frozenset(player for player, at in seen.items() if len(at) == len(shared))
        if any(player < added for player in always - players):
            continue
        if always:
            yield [regular[player] for player in sorted(always)], len(shared)
        todo += [(at, always, player) for player, at in seen.items() if player >= added and player not in always and len(at) >= min_games]


def regular_groups(company: DataFrame, min_players: int, min_games: int) -> DataFrame:
    """(players, n_players, n_games) of every group that shares at least ``min_games`` games.

    ``company`` (anchor, partners) has a row for each game of each player, with those who took
    part and come after the anchor in an order that is the same for all games; rows with fewer
    than ``min_players - 1`` partners may be missing.  A group is found among the games of its
    first player.  It is complete unless somebody before that player was in all of its games
    too: then the group of the last such player has the same games, and names this one.
    """

    def found(rows: Iterator[tuple[str, list[str]]]) -> Iterator[tuple[list[str], int, bool]]:
        for anchor, games in groupby(rows, lambda row: row[0]):
            for partners, n_games in _regular_company([partners for _, partners in games], min_games):
                if len(partners) >= min_players - 1:
                    yield sorted([anchor, *partners]), n_games, True
                if len(partners) >= min_players:
                    yield partners, n_games, False

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for some in batched(found(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), _FOUND.types)], schema=_FOUND)

    dealt = company.select("anchor", "partners").repartition("anchor").sortWithinPartitions("anchor")
    sets = dealt.mapInArrow(search, "players array<string>, n_games long, complete boolean")
    groups = sets.groupBy("players", "n_games").agg(F.bool_and("complete").alias("complete")).filter("complete")
    return groups.select("players", F.size("players").alias("n_players"), "n_games")
