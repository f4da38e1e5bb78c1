"""Helpers that tests share: the tables in DuckDB, and comparing rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = (
    "counties",
    "tract_cells",
    "tract_cells_fine",
    "tract_scores",
    "protected_areas",
    "area_cells",
    "area_cells_fine",
    "richness_cells",
    "land_purchases",
    "landvote",
    "protected_areas_previous",
    "tract_shapes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def same_rows(got, want, rel=1e-9, abs_=1e-9, ordered=False) -> None:
    """Assert two row lists are equal as multisets (or in order), floats within tolerance."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (g, w)
            elif isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (g, w)
            else:
                assert a == b, (g, w)
