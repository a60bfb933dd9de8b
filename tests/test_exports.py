"""Export parsing checked line by line against a plain-Python version of the rules."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from playstyle.plans import exports as EX
from playstyle.sources import exports as X

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _number(v, bounds, may_be_quoted=False):
    """(value, ok) of a numeric field under the ingest rules."""
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return (v, True) if bounds[0] <= v <= bounds[1] else (None, False)
    if may_be_quoted and isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v)
        return (n, True) if bounds[0] <= n <= bounds[1] else (None, False)
    if isinstance(v, dict):
        for key in ("$numberInt", "$numberLong"):
            w = v.get(key)
            if isinstance(w, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", w) and bounds[0] <= int(w) <= bounds[1]:
                return int(w), True
        return None, False
    return None, False


def _string(v):
    if v is None:
        return None, True
    return (v, True) if isinstance(v, str) else (None, False)


def _oid(v):
    if v is None:
        return None, True
    if isinstance(v, str):
        return v, True
    if isinstance(v, dict) and isinstance(v.get("$oid"), str):
        return v["$oid"], True
    return None, False


def reference_parse(line: str):
    """(reason, document) of one export line."""
    text = line.strip(" \t\r\n\f")
    if text == "":
        return "empty", None
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    oid, ok1 = _oid(doc.get("_id"))
    sid, ok2 = _string(doc.get("sid"))
    sname, ok3 = _string(doc.get("sname"))
    rank, ok4 = _number(doc.get("rank"), INT32, may_be_quoted=True)
    upd, ok5 = _number(doc.get("updateAt"), INT64)
    games, ok6 = None, True
    raw = doc.get("games")
    if raw is not None:
        if not isinstance(raw, list):
            ok6 = False
        else:
            games = []
            for g in raw:
                if g is None:
                    games.append(None)
                    continue
                if not isinstance(g, dict):
                    ok6 = False
                    break
                gid, ok = _string(g.get("gid"))
                entry = [gid]
                for name in ("kill", "death", "assist", "wards", "cs", "length"):
                    val, val_ok = _number(g.get(name), INT32)
                    entry.append(val)
                    ok = ok and val_ok
                ok6 = ok6 and ok
                games.append(tuple(entry))
    if not all((ok1, ok2, ok3, ok4, ok5, ok6)):
        return "wrong_type", None
    return None, (oid, sid, sname, rank, upd, tuple(games) if games is not None else None)


def spark_parse(df):
    out = {}
    for r in df.collect():
        games = None if r["games"] is None else tuple(None if g is None else tuple(g) for g in r["games"])
        doc = None if r["reason"] else (r["oid"], r["sid"], r["sname"], r["rank"], r["updateAt"], games)
        out[r["line_id"]] = (r["reason"], doc)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_json(spark, sf001, scale):
    data_dir = sf001 if scale == "sf0.01" else sf001.rsplit("/", 1)[0] + "/odd"
    path = os.path.join(data_dir, "doc_exports.parquet")
    lines = pq.read_table(path).to_pylist()
    got = spark_parse(X.parse_export_lines(spark.read.parquet(path)))
    assert len(got) == len(lines)
    for row in lines:
        assert got[row["line_id"]] == reference_parse(row["line"] or ""), row["line_id"]


def test_parse_odd_lines(spark):
    # Made-up export lines covering every accepted form and every rejection.
    lines = [
        '{"_id": {"$oid": "a1"}, "sid": "7", "sname": "Zoë", "rank": "12", "updateAt": {"$numberLong": "1570936560"},'
        ' "games": [{"gid": "g", "kill": {"$numberInt": "3"}, "death": 0, "assist": 1, "wards": 2, "cs": 30,'
        ' "length": 600}, null, {"gid": "h", "cs": 10, "length": 300}], "region": "kr"}',
        '  \t{"sid": "8", "sname": "Zo\\u00eb", "rank": 5, "updateAt": 1570936560, "games": []}\t ',
        '{"sid": "9", "games": null}',
        '{"sid": "9"',
        "   ",
        "[1, 2]",
        '{"sid": 9}',
        '{"sid": "9", "rank": "top"}',
        '{"sid": "9", "games": {"gid": "x"}}',
        '{"sid": "9", "games": [{"gid": "x", "kill": "3"}]}',
        '{"sid": "9", "rank": 2.5}',
    ]
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id bigint, export_file string, line string")
    got = spark_parse(X.parse_export_lines(df))
    expected = {i: reference_parse(line) for i, line in enumerate(lines)}
    assert got == expected
    assert [got[i][0] for i in range(len(lines))] == [
        None, None, None, "malformed", "empty", "malformed", "wrong_type", "wrong_type", "wrong_type", "wrong_type", "wrong_type",
    ]
    assert got[0][1][2] == got[1][1][2] == "Zoë"


def test_ingest_writes_documents_and_quarantine(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/ingest"
    docs = EX.ingest_export_documents(spark, sf001, out_dir=out)
    rejects = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(os.path.join(sf001, "doc_exports.parquet")).count()
    assert docs.count() + rejects.count() == total
    assert docs.select("line_id").distinct().count() == docs.count()


def test_strict_mode_fails_on_a_rejected_line(spark, sf001, scratch_dir):
    with pytest.raises(Exception):
        EX.ingest_export_documents(spark, sf001, strict=True).collect()
    with pytest.raises(Exception):
        EX.ingest_export_documents(spark, sf001, out_dir=f"{scratch_dir}/strict", strict=True)


def test_strict_mode_passes_clean_lines(spark):
    # Made-up clean export lines.
    lines = ['{"sid": "1", "rank": 3, "updateAt": 1570936560, "games": []}', '{"sid": "2"}']
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id bigint, export_file string, line string")
    assert X.ingest_export_documents(df, strict=True).count() == 2
