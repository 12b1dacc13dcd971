"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame

LANDING_TABLES = [
    "locations",
    "station_snapshots",
    "status_readings",
    "weather_docs",
    "forecast_rows",
    "trips",
    "daily_weather",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "toArray"):
        v = list(v.toArray())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), 6) + 0.0
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df: DataFrame, tables_dir: str, sql: str) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when they agree)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = normalised(df.collect())
    want = normalised(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    from collections import Counter

    got_n, want_n = Counter(got), Counter(want)
    extra = list((got_n - want_n).elements())
    missing = list((want_n - got_n).elements())
    # Values rounded to 6 places can land on either side of a rounding boundary when the two
    # engines sum in different orders; pair such leftovers within a small tolerance.
    unpaired = []
    for row in extra:
        match = next((m for m in missing if _close(row, m)), None)
        if match is None:
            unpaired.append(row)
        else:
            missing.remove(match)
    extra = unpaired
    if extra or missing:
        problems.append(f"{len(extra)} rows only in spark, e.g. {extra[:3]}")
        problems.append(f"{len(missing)} rows only in sql, e.g. {missing[:3]}")
    return problems
