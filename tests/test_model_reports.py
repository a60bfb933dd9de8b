"""Reports built on stored models, checked against numpy on the same points."""

import numpy as np
import pytest

from playstyle.plans import inputs as I
from playstyle.plans import models as MD
from playstyle.plans import segmentation as SG
from playstyle.plans import tables as TB

from test_models import brute_silhouette, matrix, nearest


def test_score_with_saved_model(spark, sf001, scratch_dir):
    _, centres = I.saved_model(spark, sf001, "kda3_k4")
    sids, x = matrix(SG.build_points(spark, sf001))
    labels = nearest(x, centres)
    got = MD.score_with_saved_model(spark, sf001, out_path=f"{scratch_dir}/scored").collect()
    assert len(got) == len(x)
    expected = sorted(zip(sids, map(tuple, x), labels.tolist()))
    actual = sorted((r["sid"], (r["kda"], r["avg_wards"], r["avg_cs_per_min"]), r["cluster"]) for r in got)
    assert [(s, c) for s, _, c in actual] == [(s, c) for s, _, c in expected]
    sil = brute_silhouette(x, labels)
    assert all(r["silhouette"] == pytest.approx(sil, abs=1e-9) for r in got)
    assert spark.read.parquet(f"{scratch_dir}/scored").count() == len(x)


def test_score_with_saved_model_refuses_other_spaces(spark, sf001):
    with pytest.raises(Exception):
        MD.score_with_saved_model(spark, sf001, model_name="mean5_k5").collect()
    with pytest.raises(Exception):
        MD.score_with_saved_model(spark, sf001, model_name="no_such_model").collect()


def test_saved_model_agreement(spark, sf001):
    _, k4 = I.saved_model(spark, sf001, "kda3_k4")
    _, k6 = I.saved_model(spark, sf001, "kda3_k6")
    _, x = matrix(TB.assemble_vector(spark, sf001))
    pairs = {}
    for a, b in zip(nearest(x, k4), nearest(x, k6)):
        pairs[(int(a), int(b))] = pairs.get((int(a), int(b)), 0) + 1
    got = {(r["cluster_k4"], r["cluster_k6"]): r["n_points"] for r in MD.saved_model_agreement(spark, sf001).collect()}
    assert got == pairs


def test_style_changes_between_snapshots(spark, sf001):
    _, centres = I.saved_model(spark, sf001, "kda3_k4")
    before_ids, before = matrix(I.kda3_points(spark, sf001, 1570914960))
    after_ids, after = matrix(I.kda3_points(spark, sf001, 1570936560))
    b = dict(zip(before_ids, nearest(before, centres).tolist()))
    a = dict(zip(after_ids, nearest(after, centres).tolist()))
    expected = {s: (b[s], a[s], b[s] != a[s]) for s in set(a) & set(b)}
    got = {r["sid"]: (r["cluster_from"], r["cluster_to"], r["changed"]) for r in MD.style_changes_between_snapshots(spark, sf001).collect()}
    assert got == expected


def complete_probes(spark, data_dir):
    rows = I.probes(spark, data_dir).collect()
    return [r for r in rows if None not in (r["kda"], r["avg_wards"], r["avg_cs_per_min"])]


def test_probe_cluster_assignment(spark, sf001):
    probes = complete_probes(spark, sf001)
    expected = {}
    for name in I.saved_model_names(spark, sf001, "kda3"):
        _, centres = I.saved_model(spark, sf001, name)
        for p in probes:
            point = np.array([[p["kda"], p["avg_wards"], p["avg_cs_per_min"]]])
            c = int(nearest(point, centres)[0])
            expected[(p["probe_id"], name)] = (p["sid"], c, float(np.linalg.norm(point[0] - np.array(centres[c]))))
    got = MD.probe_cluster_assignment(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        sid, c, d = expected[(r["probe_id"], r["model_name"])]
        assert (r["sid"], r["cluster"]) == (sid, c)
        assert r["distance"] == pytest.approx(d, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("n", [10, 3])
def test_probe_nearest_players(spark, sf001, n):
    sids, x = matrix(TB.assemble_vector(spark, sf001))
    got = {}
    for r in MD.probe_nearest_players(spark, sf001, n=n).collect():
        got.setdefault(r["probe_id"], []).append((r["pos"], r["sid"], r["distance"]))
    probes = complete_probes(spark, sf001)
    assert set(got) == {p["probe_id"] for p in probes}
    for p in probes:
        point = np.array([p["kda"], p["avg_wards"], p["avg_cs_per_min"]])
        dist = np.sqrt(((x - point) ** 2).sum(axis=1))
        ranked = sorted(zip(dist.tolist(), sids))[:n]
        rows = sorted(got[p["probe_id"]])
        assert [pos for pos, _, _ in rows] == list(range(1, len(ranked) + 1))
        assert [s for _, s, _ in rows] == [s for _, s in ranked]
        assert [d for _, _, d in rows] == pytest.approx([d for d, _ in ranked], rel=1e-9)


def test_style_history_agrees_with_two_crawl_changes(spark, sf001):
    history = {(r["sid"], r["updateAt"]): r for r in MD.player_style_history(spark, sf001).collect()}
    changes = MD.style_changes_between_snapshots(spark, sf001).collect()
    assert changes
    for r in changes:
        assert history[(r["sid"], 1570914960)]["cluster"] == r["cluster_from"]
        assert history[(r["sid"], 1570936560)]["cluster"] == r["cluster_to"]
    for r in history.values():
        if r["prev_update_at"] is None:
            assert r["crawl_seq"] == 1 and r["prev_cluster"] is None and r["changed"] is None
        else:
            prev = history[(r["sid"], r["prev_update_at"])]
            assert prev["crawl_seq"] == r["crawl_seq"] - 1
            assert r["changed"] == (prev["cluster"] != r["cluster"])


def test_cluster_drift_counts_the_history_rows(spark, sf001):
    per_crawl = {}
    for r in MD.player_style_history(spark, sf001).collect():
        per_crawl.setdefault(r["updateAt"], {}).setdefault(r["cluster"], 0)
        per_crawl[r["updateAt"]][r["cluster"]] += 1
    drift = MD.cluster_drift_per_crawl(spark, sf001).collect()
    got = {}
    for r in drift:
        got.setdefault(r["updateAt"], {})[r["cluster"]] = r["n_players"]
    assert got == per_crawl
    for crawl, counts in got.items():
        total = sum(counts.values())
        shares = [r["share"] for r in drift if r["updateAt"] == crawl]
        assert sum(shares) == pytest.approx(1.0)
        assert all(r["share"] == pytest.approx(r["n_players"] / total) for r in drift if r["updateAt"] == crawl)
