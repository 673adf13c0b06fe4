"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("tracks", "genre_tracks", "period_events")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return _norm(a, 17) == _norm(b, 17)


def _exact_part(v):
    """The row with every double blanked out: what must match exactly."""
    if isinstance(v, float):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_exact_part(x) for x in v)
    return _norm(v, 17)


def same_rows(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists. Rows are grouped by their non-double fields, which
    must agree exactly; within a group every Spark row must pair with a distinct DuckDB row
    whose doubles agree within a relative ``rel`` (summation order may differ)."""
    groups: dict = {}
    for side, rows in ((0, spark_rows), (1, duck_rows)):
        for r in rows:
            groups.setdefault(_exact_part(tuple(r)), ([], []))[side].append(tuple(r))
    for _, (xs, ys) in groups.items():
        if len(xs) != len(ys):
            return False, (f"row counts differ ({len(xs)} in Spark, {len(ys)} in DuckDB) "
                           f"for {(xs or ys)[0]}")
        key = lambda r: repr(_norm(r, digits))
        free = sorted(ys, key=key)
        for x in sorted(xs, key=key):
            hit = next((i for i, y in enumerate(free) if _close(x, y, rel)), None)
            if hit is None:
                return False, f"no DuckDB row matches Spark row {x}; nearest: {free[:2]}"
            free.pop(hit)
    return True, ""
