"""Clustering by role, from exports and from stored features, and scoring with loaded or large models."""

import os

import numpy as np
import pytest

from playstyle.functions import vectors as V
from playstyle.plans import exports as EX
from playstyle.plans import inputs as I
from playstyle.plans import models as MD
from playstyle.plans import segmentation as SG
from pyspark.sql import functions as F
from test_models import brute_silhouette, nearest


def assert_local_solution(x, labels, k=4):
    """No more than 1 % of the points lie nearer the mean of another cluster, and no cluster is empty."""
    assert len(set(labels.tolist())) == min(k, len(np.unique(x, axis=0)))
    means = {c: x[labels == c].mean(axis=0) for c in set(labels.tolist())}
    own = np.array([((p - means[c]) ** 2).sum() for p, c in zip(x, labels)])
    best = np.min([((x - m) ** 2).sum(axis=1) for m in means.values()], axis=0)
    assert (best < own - 1e-12).mean() <= 0.01


ROLE_FEATURES = """
WITH cohort AS (
  SELECT sid, unnest(games) AS g FROM player_docs WHERE updateAt = 1570936560 AND rank <= 300
), roles AS (SELECT gid, sid, arg_max(role, role_id) AS role FROM game_roles WHERE role IS NOT NULL GROUP BY gid, sid)
SELECT role, c.sid, count(*) AS n_games,
       (sum(coalesce(g.kill, 0)) + sum(coalesce(g.assist, 0))) / sum(coalesce(g.death, 0)) AS kda,
       avg(coalesce(g.wards, 0)) AS avg_wards
FROM cohort c JOIN roles r ON r.sid = c.sid AND r.gid = g.gid
WHERE g.cs IS NOT NULL AND g.length > 0
GROUP BY role, c.sid HAVING sum(coalesce(g.death, 0)) > 0
"""


def test_segment_players_from_exports(spark, sf001, scratch_dir):
    rows = SG.segment_players_from_exports(spark, sf001, out_dir=scratch_dir).collect()
    features = EX.cohort_from_exports_features(spark, sf001).filter("kda IS NOT NULL").select("sid", "kda", "avg_wards", "avg_cs_per_min")
    points = features.union(I.probes(spark, sf001).select(*features.columns).dropna())
    assert sorted(tuple(r)[:4] for r in rows) == sorted(map(tuple, points.collect()))
    x, labels = np.array([tuple(r)[1:4] for r in rows]), np.array([r["cluster"] for r in rows])
    assert_local_solution(x, labels)
    assert rows[0]["silhouette"] == pytest.approx(brute_silhouette(x, labels), abs=1e-6)
    for part in ("exports/quarantine", "quarantine", "features", "model", "assignments"):
        assert os.path.isdir(f"{scratch_dir}/{part}")


def test_clustering_takes_documents_from_json_lines(spark, sf001, scratch_dir):
    docs = I.documents(spark, sf001)
    docs.write.json(f"{scratch_dir}/json")
    lines = spark.read.schema(docs.schema).json(f"{scratch_dir}/json")
    found = SG.segment_documents(lines, I.probes(spark, sf001), f"{scratch_dir}/job")
    assert sorted(r["sid"] for r in found.collect()) == sorted(r["sid"] for r in SG.build_points(spark, sf001).collect())


def test_models_of_any_size_are_scored(spark):
    rng = np.random.default_rng(1)
    centres = {i: c.tolist() for i, c in enumerate(rng.normal(size=(1500, 2)))}
    x = rng.normal(size=(50, 2))
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "i int, features array<double>")
    got = {r["i"]: r["cluster"] for r in points.select("i", V.nearest(F.col("features"), centres)["cluster"].alias("cluster")).collect()}
    assert [got[i] for i in range(50)] == nearest(x, centres).tolist()


def test_sweep_metrics_match_a_fit_on_the_same_points(spark, sf001):
    (row,) = MD.sweep_k(spark, sf001, ks=(3,)).collect()
    x = np.array([r["features"] for r in I.kda3_points(spark, sf001).collect()])
    centres = {r["cluster"]: r["centre"] for r in MD.kmeans_fit(spark, sf001, k=3).collect()}
    labels = nearest(x, centres)
    assert row["silhouette"] == pytest.approx(brute_silhouette(x, labels), abs=1e-6)
    assert row["cost"] == pytest.approx(sum(((p - centres[c]) ** 2).sum() for p, c in zip(x, labels)), rel=1e-9)
