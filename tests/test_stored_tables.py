"""The stored feature tables, models and assignments hold what they should, and the sweeps report what their fits give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstyle.operators import clustering as K
from playstyle.plans import models as MD
from playstyle.plans import segmentation as SG
from playstyle.plans import sql as REF

from conftest import TABLES
from helpers import assert_same_rows, duck_rows, spark_rows
from test_models import brute_silhouette, matrix, nearest


@pytest.mark.parametrize("query", [SG.write_feature_table, SG.scan_feature_table, SG.features_read_or_build])
def test_feature_tables_hold_players_and_probes(spark, sf001, query):
    _, rows = duck_rows(REF.text("append_probe_rows"), sf001, TABLES)
    expected = {(sid, tuple(point)): n for (sid, *point), n in rows.items() if None not in point}
    assert spark_rows(query(spark, sf001)) == expected


@pytest.mark.parametrize("query", [SG.save_model, SG.load_model])
def test_models_hold_their_centres(spark, sf001, query):
    sql = "SELECT cluster, centre FROM saved_centres WHERE model_name = 'kda3_k4'"
    assert_same_rows(spark_rows(query(spark, sf001, "kda3_k4")), duck_rows(sql, sf001, TABLES)[1])


def test_assignments_are_read_as_written(spark, sf001, scratch_dir):
    expected = spark_rows(MD.project_assignments(spark, sf001))
    assert spark_rows(SG.write_assignments(spark, sf001, scratch_dir)) == expected
    assert spark_rows(SG.scan_assignments(spark, sf001, scratch_dir)) == spark_rows(SG.scan_assignments(spark, sf001)) == expected


def test_silhouette_per_player_averages_to_the_definition(spark, sf001):
    rows = MD.silhouette_per_player(spark, sf001).collect()
    points = dict(zip(*matrix(MD.assign_clusters(spark, sf001)), strict=True))
    x, labels = np.array([points[r["sid"]] for r in rows]), np.array([r["cluster"] for r in rows])
    assert np.mean([r["s"] for r in rows]) == pytest.approx(brute_silhouette(x, labels))
    for i in (0, 5, 17):
        apart = ((x - x[i]) ** 2).sum(axis=1)
        own = labels == labels[i]
        if own.sum() > 1:
            others = [apart[labels == c].mean() for c in set(labels) - {labels[i]}]
            assert (rows[i]["a"], rows[i]["b"]) == pytest.approx((apart[own].sum() / (own.sum() - 1), min(others)))


def test_sweeps_report_the_silhouette_and_cost_of_their_fits(spark, sf001):
    swept = {(f"pca{r['dims']}", r["k"]): (r["silhouette"], r["cost"]) for r in MD.sweep_pca_k(spark, sf001, dims=(1, 2, 3), ks=(2, 3)).collect()}
    compared = {(r["space"], r["k"]): (r["silhouette"], r["cost"]) for r in MD.compare_feature_spaces(spark, sf001, ks=(2, 3)).collect()}
    assert len(swept) == 6 and len(compared) == 8
    projected = MD.pca_project(spark, sf001)
    for dims in (1, 3):
        points = projected.select("sid", F.array(*[f"pc{i + 1}" for i in range(dims)]).alias("features"))
        _, x = matrix(points)
        centres = K.centres_of(K.fit_prepared(K.prepare_points(points), k=3, seed=1))
        labels = nearest(x, centres)
        cost = sum(((row - np.array(centres[c])) ** 2).sum() for row, c in zip(x, labels, strict=True))
        for found in (swept, compared):
            assert found[f"pca{dims}", 3] == pytest.approx((brute_silhouette(x, labels), cost), rel=1e-6)
