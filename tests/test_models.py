"""Model queries checked against brute-force numpy versions of the same definitions."""

import numpy as np
import pytest

from playstyle.operators import clustering as K
from playstyle.plans import inputs as I
from playstyle.plans import models as MD
from playstyle.plans import tables as TB


def matrix(df, column="features"):
    rows = df.collect()
    return [r["sid"] for r in rows], np.array([list(r[column]) for r in rows], dtype=float)


def brute_silhouette(x: np.ndarray, labels: np.ndarray):
    """Mean silhouette under squared Euclidean distance, straight from the definition."""
    clusters = sorted(set(labels.tolist()))
    if len(clusters) < 2:
        return None
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in clusters if c != labels[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(s))


def nearest(x: np.ndarray, centres: dict[int, list[float]]) -> np.ndarray:
    ids = sorted(centres)
    c = np.array([centres[i] for i in ids])
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return np.array(ids)[d.argmin(axis=1)]


def test_kmeans_fit_is_a_local_solution(spark, sf001):
    fit = MD.kmeans_fit(spark, sf001).collect()
    _, x = matrix(TB.assemble_vector(spark, sf001))
    centres = {r["cluster"]: list(r["centre"]) for r in fit}
    assert len(centres) == 4
    labels = nearest(x, centres)
    span = x.max(axis=0) - x.min(axis=0)
    for r in fit:
        members = x[labels == r["cluster"]]
        assert len(members) == r["size"] > 0
        assert np.all(np.abs(members.mean(axis=0) - np.array(r["centre"])) <= 1e-3 * span + 1e-12)
    assert sum(r["size"] for r in fit) == len(x)


@pytest.mark.parametrize("model_name", ["kda3_k4", "kda3_k6", "mean5_k5"])
def test_assign_silhouette_and_cost_match_brute_force(spark, sf001, model_name):
    _, centres = I.saved_model(spark, sf001, model_name)
    assigned = MD.assign_clusters(spark, sf001, model_name)
    _, x = matrix(assigned)
    labels = np.array([r["cluster"] for r in assigned.collect()])
    assert np.array_equal(labels, nearest(x, centres))

    score = MD.silhouette_score(spark, sf001, model_name).first()
    assert score["n_points"] == len(x)
    assert score["silhouette"] == pytest.approx(brute_silhouette(x, labels), abs=1e-9)

    cost = MD.training_cost(spark, sf001, model_name).first()
    own = np.array([centres[c] for c in labels])
    assert cost["cost"] == pytest.approx(float(((x - own) ** 2).sum()), rel=1e-9)


def test_silhouette_on_odd_assignments(spark):
    # Made-up points: a repeated point, a lone point in its own cluster, and a tie a = b.
    rows = [
        ("p1", [0.0, 0.0], 0),
        ("p2", [0.0, 0.0], 0),
        ("p3", [1.0, 0.0], 0),
        ("p4", [5.0, 5.0], 1),
        ("p5", [9.0, 1.0], 2),
        ("p6", [9.0, 3.0], 2),
    ]
    df = spark.createDataFrame(rows, "sid string, features array<double>, cluster int")
    got = K.silhouette_score(df, dims=2).first()
    x = np.array([r[1] for r in rows])
    labels = np.array([r[2] for r in rows])
    assert got["n_clusters"] == 3 and got["n_points"] == 6
    assert got["silhouette"] == pytest.approx(brute_silhouette(x, labels), abs=1e-12)

    one = spark.createDataFrame([r for r in rows if r[2] == 0], df.schema)
    assert K.silhouette_score(one, dims=2).first()["silhouette"] is None


def test_pca_fit_and_projection_match_numpy(spark, sf001):
    means = TB.player_mean_features(spark, sf001).collect()
    x = np.array([[r["avg_kill"], r["avg_death"], r["avg_assist"], r["avg_wards"], r["avg_cs_per_min"]] for r in means])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]

    fit = sorted(MD.pca_fit(spark, sf001).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in fit] == [1, 2, 3]
    signs = []
    for i, r in enumerate(fit):
        got = np.array([r["kill"], r["death"], r["assist"], r["wards"], r["cs_per_min"]])
        sign = 1.0 if np.dot(got, vecs[:, i]) > 0 else -1.0
        signs.append(sign)
        assert np.allclose(got, sign * vecs[:, i], atol=1e-6)
        assert r["variance_share"] == pytest.approx(vals[i] / vals.sum(), rel=1e-6)

    proj = {r["sid"]: (r["pc1"], r["pc2"], r["pc3"]) for r in MD.pca_project(spark, sf001).collect()}
    assert len(proj) == len(means)
    for r, row in zip(means, x):
        expected = [signs[i] * float(row @ vecs[:, i]) for i in range(3)]
        assert proj[r["sid"]] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_sweep_k_reports_each_k(spark, sf001):
    rows = sorted(MD.sweep_k(spark, sf001, ks=(2, 3)).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == [2, 3]
    for r in rows:
        assert -1.0 <= r["silhouette"] <= 1.0 and r["cost"] >= 0


def test_standardise_matches_numpy(spark, sf001):
    from playstyle.operators import projection as P

    points = I.mean5_points(spark, sf001)
    sids, x = matrix(points)
    got = dict(zip(*matrix(P.standardise(points, 5))))
    expected = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    for sid, row in zip(sids, expected):
        assert got[sid] == pytest.approx(row.tolist(), rel=1e-9, abs=1e-9)


def test_standardise_turns_constant_components_to_zero(spark):
    from playstyle.operators import projection as P

    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 4.0]), ("c", [1.0, 6.0])], "sid string, features array<double>")
    got = {r["sid"]: r["features"] for r in P.standardise(df, 2).collect()}
    assert got == {"a": [0.0, -1.0], "b": [0.0, 0.0], "c": [0.0, 1.0]}
    single = spark.createDataFrame([("a", [3.0])], "sid string, features array<double>")
    assert P.standardise(single, 1).collect()[0]["features"] == [0.0]


def test_feature_scaling_comparison(spark, sf001):
    ks = (2, 3)
    rows = MD.feature_scaling_comparison(spark, sf001, ks=ks).collect()
    assert sorted((r["space"], r["scaling"], r["k"]) for r in rows) == sorted(
        (s, c, k) for s in ("kda3", "mean5") for c in ("none", "standard") for k in ks
    )
    unscaled = {r["k"]: (r["silhouette"], r["cost"]) for r in MD.sweep_k(spark, sf001, ks=ks).collect()}
    for r in rows:
        assert -1.0 <= r["silhouette"] <= 1.0 and r["cost"] >= 0
        if (r["space"], r["scaling"]) == ("kda3", "none"):
            assert (r["silhouette"], r["cost"]) == pytest.approx(unscaled[r["k"]])
    sids, x = matrix(I.kda3_points(spark, sf001))
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    scaled = spark.createDataFrame([(s, row.tolist()) for s, row in zip(sids, z)], "sid string, features array<double>")
    expected = {k: (sil, cost) for k, sil, cost in MD.sweep(scaled, ks)}
    for r in rows:
        if (r["space"], r["scaling"]) == ("kda3", "standard"):
            assert (r["silhouette"], r["cost"]) == pytest.approx(expected[r["k"]], rel=1e-6, abs=1e-9)
