"""Result comparison between Spark DataFrames and DuckDB statements."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "book_lines", "photos", "photo_dumps", "purchase_log", "regions",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, rounded: bool = True):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value) or not rounded:
            return value
        return float(f"{value:.8g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, rounded) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, rounded) for v in value)
    return value


def normalised(rows, rounded: bool = True) -> Counter:
    return Counter(tuple(_norm(v, rounded) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(
        (round(v, 4) if isinstance(v, float) else (1, v) if isinstance(v, str) else (0, str(v))) for v in row
    )


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows.

    Doubles compare with a relative tolerance of 1e-9 (sums and means may add
    in a different order).
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    actual = spark_df.select(*cols).collect()
    got, want = normalised(actual), normalised(expected)
    if got != want:
        a = sorted(normalised(actual, False).elements(), key=_sort_key)
        b = sorted(normalised(expected, False).elements(), key=_sort_key)
        if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
            return len(actual)
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(actual)
