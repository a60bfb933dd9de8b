"""Who met whom: crowded game ids and components, on small rows."""

import random
from playstyle.operators import graph


def write_played(spark, folder, played):
    """A documents table with one document for each (sid, gids)."""
    rows = [(i, sid, [(gid,) for gid in gids]) for i, (sid, gids) in enumerate(played)]
    spark.createDataFrame(rows, "doc_id long, sid string, games array<struct<gid:string>>").write.parquet(f"{folder}/player_docs.parquet")


def brute_groups(played, min_players, min_games):
    """Every set of players that is the whole company of at least ``min_games`` games."""
    games = {}
    for sid, gids in played:
        for gid in gids:
            games.setdefault(gid, set()).add(sid)
    sets = todo = {frozenset(g) for g in games.values()}
    while todo:
        todo = {a & frozenset(g) for a in todo for g in games.values()} - sets
        sets = sets | todo
    for players in sets:
        shared = sum(players <= g for g in games.values())
        if len(players) >= min_players and shared >= min_games:
            yield tuple(sorted(players)), len(players), shared


def test_components_of_chains_hubs_and_odd_links(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(70)]
    hub = [("h500", f"h{i:03d}") for i in range(500)]
    links = spark.createDataFrame([*chain, *hub, *hub[:9], ("x", "x"), (None, "y")], "a string, b string")
    got = dict(map(tuple, graph.components(links).collect()))
    assert got == {f"c{i:03d}": "c000" for i in range(71)} | {f"h{i:03d}": "h000" for i in range(501)}
    assert graph.components(links.limit(0)).count() == 0
