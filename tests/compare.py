"""Compare a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import duckdb


@dataclass
class Rows:
    columns: list[str]
    rows: list[tuple]


def duckdb_rows(sql: str, data_dir: str, tables=("raw_claims", "claim_pages", "model_runs")) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, [tuple(r) for r in cur.fetchall()])


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (float, int)) and isinstance(b, (float, int)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: Rows, rel: float = 1e-9, ordered: bool = False):
    """Same column names in order and the same rows as a multiset; doubles within ``rel``."""
    got = spark_rows(spark_df) if not isinstance(spark_df, Rows) else spark_df
    assert got.columns == expected.columns, (got.columns, expected.columns)
    a = [tuple(_norm(v) for v in r) for r in got.rows]
    b = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            assert _close(x, y, rel), f"column {got.columns[i]}: {x!r} != {y!r}\n{ra}\n{rb}"
