"""Comparison helpers: rows as order-free multisets with float tolerance."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, Decimal, np.floating)):
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, data_dir: str, tables) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    con.close()
    return cols, rows


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {str(list(missing)[:2])[:400]} extra {str(list(extra)[:2])[:400]}"
    )


def java_double_text(v: float) -> str:
    """A double as its shortest round-trip decimal, in the JVM's layout:
    at least one digit after the point, and d.dddEn below 1e-3 or from 1e7 on."""
    if math.isnan(v):
        return "NaN"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    shortest = Decimal(repr(abs(v)))
    exp = shortest.adjusted()
    sig = "".join(map(str, shortest.as_tuple().digits)).rstrip("0") or "0"
    if 1e-3 <= abs(v) < 1e7:
        if exp >= 0:
            whole = sig[: exp + 1].ljust(exp + 1, "0")
            frac = sig[exp + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-exp - 1) + sig
        return f"{sign}{whole}.{frac}"
    return f"{sign}{sig[0]}.{sig[1:] or '0'}E{exp}"
