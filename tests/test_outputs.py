"""Text lines, plot tables, projected clustering and model storage."""

import numpy as np
import pytest
from playstyle.plans import inputs as I
from playstyle.plans import models as MD

from helpers import java_double_text
from test_models import nearest


def test_format_assignment_lines(spark, sf001):
    rows = MD.project_assignments(spark, sf001).collect()
    expected = sorted(
        f"({r['sid']},[{','.join(java_double_text(v) for v in r['features'])}]) -> {r['prediction']}" for r in rows
    )
    got = sorted(r["line"] for r in MD.format_assignment_lines(spark, sf001).collect())
    assert got == expected


def test_format_metric_lines(spark, sf001):
    expected = {}
    for name in I.saved_model_names(spark, sf001):
        _, centres = I.saved_model(spark, sf001, name)
        sil = MD.silhouette_score(spark, sf001, name).first()["silhouette"]
        cost = MD.training_cost(spark, sf001, name).first()["cost"]
        sil_text = "NaN" if sil is None else java_double_text(sil)
        expected[name] = (
            f"k = {len(centres)}'s Silhouette with squared euclidean distance = {sil_text}, "
            f"cost = {java_double_text(cost)}"
        )
    got = {r["space"]: r["line"] for r in MD.format_metric_lines(spark, sf001).collect()}
    assert got == expected


def test_format_metric_line_of_single_fit(spark):
    from playstyle.operators import text as TX

    metrics = spark.createDataFrame([("kda3", None, None, 1.5)], "space string, k int, silhouette double, cost double")
    assert TX.format_metric_lines(metrics).first()["line"] == "Silhouette with squared euclidean distance = NaN"


@pytest.mark.parametrize("clusters", [None, {1, 3, 99}])
def test_cluster_point_series(spark, sf001, scratch_dir, clusters):
    assigned = MD.assign_clusters(spark, sf001).collect()
    expected = sorted(
        (r["cluster"], r["sid"], *r["features"]) for r in assigned if clusters is None or r["cluster"] in clusters
    )
    out = f"{scratch_dir}/points"
    got = sorted(tuple(r) for r in MD.cluster_point_series(spark, sf001, clusters=clusters, out_path=out).collect())
    assert got == expected
    written = {p.name for p in __import__("pathlib").Path(out).iterdir() if p.name.startswith("prediction=")}
    assert written == {f"prediction={c}" for c in {e[0] for e in expected}}


def test_kmeans_on_pca3_is_a_local_solution(spark, sf001):
    rows = MD.kmeans_on_pca3(spark, sf001).collect()
    proj = {r["sid"]: (r["pc1"], r["pc2"], r["pc3"]) for r in MD.pca_project(spark, sf001).collect()}
    assert {r["sid"] for r in rows} == set(proj)
    x = np.array([(r["pc1"], r["pc2"], r["pc3"]) for r in rows])
    for r, p in zip(rows, x):
        assert np.allclose(p, np.abs(proj[r["sid"]]) * np.sign(p), rtol=1e-9) or np.allclose(p, proj[r["sid"]])
    labels = np.array([r["cluster"] for r in rows])
    clusters = sorted(set(labels.tolist()))
    assert len(clusters) == 4
    means = {c: x[labels == c].mean(axis=0).tolist() for c in clusters}
    own = np.array([means[c] for c in labels])
    d_own = ((x - own) ** 2).sum(axis=1)
    d_best = np.min(np.stack([((x - np.array(m)) ** 2).sum(axis=1) for m in means.values()]), axis=0)
    assert (d_best < d_own - 1e-12).mean() <= 0.01
