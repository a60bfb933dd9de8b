"""What the jobs write beside their results, and how they treat odd input."""

import numpy as np

from playstyle.operators import clustering as K
from playstyle.plans import exports, models, segmentation, tables
from playstyle.sources import exports as X


def test_text_after_the_object_is_malformed(spark):
    # Made-up export lines; the first is whole, the others go on after the object.
    good = '{"sid": "1", "games": []}'
    lines = [good, good + " trailing", good + good, good + "}", good + "," + good]
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    parsed = X.parse_export_lines(spark.createDataFrame(rows, "line_id long, export_file string, line string"))
    assert [r["reason"] for r in parsed.orderBy("line_id").collect()] == [None] + ["malformed"] * 4


def test_ingest_writes_documents_and_quarantine(spark, sf001, scratch_dir):
    docs = exports.ingest_export_documents(spark, sf001, scratch_dir)
    stored = spark.read.parquet(scratch_dir + "/documents")
    assert stored.columns == ["doc_id", "sid", "sname", "rank", "updateAt", "games"]
    rejected = spark.read.parquet(scratch_dir + "/quarantine").count()
    total = spark.read.parquet(sf001 + "/doc_exports.parquet").count()
    assert rejected > 0 and docs.count() == stored.count() == total - rejected


def test_invalid_games_are_written(spark, sf001, scratch_dir):
    tables.typed_game_rows(spark, sf001, quarantine_path=scratch_dir + "/q").count()
    assert spark.read.parquet(scratch_dir + "/q").count() == tables.invalid_game_report(spark, sf001).count() > 0


def test_absent_cluster_gives_no_rows(spark, sf0001):
    for clusters in ([99], []):
        assert models.cluster_point_series(spark, sf0001, clusters).count() == 0
        assert segmentation.inspect_clusters(spark, sf0001, clusters).count() == 0


def test_second_call_with_the_same_path_does_not_fit(spark, sf0001, scratch_dir, monkeypatch):
    first = segmentation.model_load_or_fit(spark, sf0001, scratch_dir + "/model").collect()
    monkeypatch.setattr(K, "kmeans_estimator", None)
    assert segmentation.model_load_or_fit(spark, sf0001, scratch_dir + "/model").collect() == first


def test_distinct_players_within_five_percent(spark, sf001):
    exact = {r["updateAt"]: r["players"] for r in tables.snapshot_coverage(spark, sf001).collect()}
    for r in tables.approx_distinct_players_per_snapshot(spark, sf001).collect():
        assert np.isclose(r["players"], exact[r["updateAt"]], rtol=0.05)
