"""Result comparison: Spark DataFrames against DuckDB reference SQL or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = [
    "store_payloads",
    "store_payload_history",
    "raw_reviews",
    "scored_reviews",
    "classifier_scores",
    "review_facts",
    "bank_apps",
    "bank_dim",
    "sentiment_lexicon",
    "theme_keywords",
    "stop_words",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 2e-6
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(rows):
    def key(r):
        return tuple(round(x, 3) if isinstance(x, float) else x for x in r)

    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in key(r)))


def assert_same_rows(spark_df, expected_rows, columns=None, label=""):
    """Equal as multisets; doubles compared to 6 decimals, with a 2e-6 allowance for last-digit rounding."""
    cols = columns or spark_df.columns
    got = normalized(spark_df.select(*cols).collect())
    want = normalized(expected_rows)
    if got != want and len(got) == len(want):
        if all(_close(a, b) for a, b in zip(_coarse(got), _coarse(want))):
            return
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
