"""Streaming jobs: the kept tables equal the batch results, across a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest

from playstyle.plans import exports as EX
from playstyle.plans import streams as ST
from playstyle.plans import sql as REF
from playstyle.plans import tables as TB

from helpers import assert_same_rows, duck_rows, spark_rows


def split_table(src: str, dest_dir: str, name: str, parts: int) -> list[str]:
    """Write the rows of ``src`` in file order as ``parts`` Parquet files; return their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_arrival(sf_dir: str, work: str, name: str, parts: int = 4):
    """Input folder that receives the table's parts in two waves, as a stream would."""
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging), os.makedirs(inbox)
    paths = split_table(os.path.join(sf_dir, f"{name}.parquet"), staging, name, parts)

    def deliver(first: int, last: int) -> None:
        for p in paths[first:last]:
            os.replace(p, os.path.join(inbox, os.path.basename(p)))

    return inbox, deliver


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cohort_totals_survive_restart(spark, sf001, scratch_dir, scale):
    data_dir = sf001 if scale == "sf0.01" else sf001.rsplit("/", 1)[0] + "/odd"
    inbox, deliver = staged_arrival(data_dir, scratch_dir, "player_docs")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    deliver(0, 2)
    ST.stream_cohort_totals(spark, data_dir, out, ckpt, source=inbox)
    deliver(2, 4)
    ST.stream_cohort_totals(spark, data_dir, out, ckpt, source=inbox)
    # A restart with nothing new must not count anything twice.
    result = ST.stream_cohort_totals(spark, data_dir, out, ckpt, source=inbox)
    expected = TB.player_totals(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(spark_rows(result), spark_rows(expected), "stream_cohort_totals")
    quarantine = ST.cohort_quarantine(spark, out)
    assert_same_rows(spark_rows(quarantine), spark_rows(TB.invalid_game_report(spark, data_dir)), "quarantine")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_features_survive_restart(spark, sf001, scratch_dir, scale):
    data_dir = sf001 if scale == "sf0.01" else sf001.rsplit("/", 1)[0] + "/odd"
    inbox, deliver = staged_arrival(data_dir, scratch_dir, "player_docs", parts=5)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for first, last in ((0, 1), (1, 3), (3, 5)):
        deliver(first, last)
        result = ST.stream_snapshot_features(spark, data_dir, out, ckpt, source=inbox)
    expected = TB.features_per_snapshot(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(spark_rows(result), spark_rows(expected), "stream_snapshot_features")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_ingest_exactly_once(spark, sf001, scratch_dir, scale):
    data_dir = sf001 if scale == "sf0.01" else sf001.rsplit("/", 1)[0] + "/odd"
    inbox, deliver = staged_arrival(data_dir, scratch_dir, "doc_exports", parts=3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    deliver(0, 1)
    ST.stream_export_ingest(spark, data_dir, out, ckpt, source=inbox)
    deliver(1, 3)
    ST.stream_export_ingest(spark, data_dir, out, ckpt, source=inbox)
    docs = ST.stream_export_ingest(spark, data_dir, out, ckpt, source=inbox)
    expected = EX.ingest_export_documents(spark, data_dir)
    assert docs.columns == expected.columns
    assert docs.count() == docs.select("line_id").distinct().count()
    assert_same_rows(spark_rows(docs), spark_rows(expected), "stream_export_ingest")
    rejects = ST.export_quarantine(spark, out)
    assert_same_rows(spark_rows(rejects), spark_rows(EX.export_reject_report(spark, data_dir)), "quarantine")


def test_a_new_stream_refuses_the_output_of_another(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/out"
    ST.stream_export_ingest(spark, sf001, out, f"{scratch_dir}/first")
    with pytest.raises(ValueError):
        ST.stream_export_ingest(spark, sf001, out, f"{scratch_dir}/second")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ladder_stays_are_corrected(spark, sf001, scratch_dir, scale):
    data_dir = sf001 if scale == "sf0.01" else sf001.rsplit("/", 1)[0] + "/odd"
    inbox, deliver = staged_arrival(data_dir, scratch_dir, "player_docs", parts=5)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # The last crawls come first.
    for part in (4, 1, 3, 0, 2):
        deliver(part, part + 1)
        result = ST.stream_ladder_stays(spark, data_dir, out, ckpt, source=inbox)
    columns, expected = duck_rows(REF.text("stream_ladder_stays"), data_dir, ["player_docs"])
    assert result.columns == columns
    assert_same_rows(spark_rows(ST.stream_ladder_stays(spark, data_dir, out, ckpt, source=inbox)), expected)


def test_games_of_a_stream_are_not_kept_as_state(spark, sf0001, scratch_dir):
    # State would hold every game of every player in memory.
    ST.stream_games_with_roles(spark, sf0001, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    assert os.path.exists(f"{scratch_dir}/ckpt/games/commits/0") and not os.path.exists(f"{scratch_dir}/ckpt/games/state")


def test_players_over_spans_read_each_file_once(spark, sf001, scratch_dir):
    inbox, deliver = staged_arrival(sf001, scratch_dir, "player_docs")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for part in (3, 0, 1, 2):
        deliver(part, part + 1)
        got = ST.players_over_any_crawls(spark, sf001, out, ckpt, source=inbox).collect()
    docs = pq.read_table(f"{sf001}/player_docs.parquet", columns=["sid", "updateAt"]).to_pylist()
    seen = {}
    for d in docs:
        if d["sid"] is not None and d["updateAt"] is not None:
            seen.setdefault(d["updateAt"] // 1000 if d["updateAt"] > 10**11 else d["updateAt"], set()).add(d["sid"])
    expected = {(a, b): len(set().union(*(s for c, s in seen.items() if a <= c <= b))) for a in seen for b in seen if a <= b}
    assert {(r.from_crawl, r.to_crawl) for r in got} == set(expected) and len(got) == len(expected)
    assert all(abs(r.players - expected[r.from_crawl, r.to_crawl]) <= 0.05 * expected[r.from_crawl, r.to_crawl] for r in got)
