"""Reference SQL stating what queries of :mod:`playstyle.plans.tables` and
:mod:`playstyle.plans.models` return.

Each ``NAME.sql`` file is a standalone query over views named after the input
tables (``player_docs``, ``probe_players``, ``saved_centres``) with the default
parameters of the Spark query of the same name.  It is written for DuckDB and serves as an
independent statement of the results, used by the test-suite.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
