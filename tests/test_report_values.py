"""Approximate reports against exact values, and filtered match histories."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstyle.plans import inputs as I
from playstyle.plans import tables as TB


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_players_are_within_five_percent(spark, sf001, scale):
    data_dir = f"{sf001.rsplit('/', 1)[0]}/{scale}"
    exact = TB.scan_player_documents(spark, data_dir).groupBy("updateAt").agg(F.count_distinct("sid"), F.count("*")).collect()
    got = {r["updateAt"]: r for r in TB.approx_distinct_players_per_snapshot(spark, data_dir).collect()}
    assert set(got) == {crawl for crawl, _, _ in exact}
    for crawl, players, docs in exact:
        assert abs(got[crawl]["players"] - players) <= 0.05 * players and got[crawl]["docs"] == docs


def test_quantiles_have_nearly_the_wanted_rank(spark, sf001):
    features = TB.player_kda_features(spark, sf001).toPandas()
    rows = TB.approx_feature_quantiles(spark, sf001).collect()
    assert {r["feature"] for r in rows} == {"kda", "avg_wards", "avg_cs_per_min"}
    for r in rows:
        values = np.sort(features[r["feature"]].dropna().to_numpy(float))
        low, high = np.searchsorted(values, r["value"], "left"), np.searchsorted(values, r["value"], "right")
        assert low - 1 <= r["q"] * len(values) <= high + 1


def test_games_are_filtered_in_order(spark, sf001):
    docs = {r["doc_id"]: r["games"] for r in I.documents(spark, sf001).collect()}
    for r in TB.filter_games_array(spark, sf001).collect():
        assert r["games"] == docs[r["doc_id"]]
    for r in TB.filter_games_array(spark, sf001, lambda g: g["kill"] > 5).collect():
        games = docs[r["doc_id"]]
        assert r["games"] == (None if games is None else [g for g in games if g and (g["kill"] or 0) > 5])
