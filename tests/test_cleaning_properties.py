"""Property test: cleaning random raw rows equals a plain-Python cleaner, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators import cleaning
from revlens.sources.tables import SCHEMAS

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INSTANT = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def py_stars(s):
    if s is None:
        return None
    t = s.strip()
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return int(v) if 1 <= v <= 5 else None


def py_day(s):
    if s is None:
        return None
    m = INSTANT.fullmatch(s.strip())
    if not m:
        return None
    try:
        day = dt.date(int(m[1]), int(m[2]), int(m[3]))
        if m[4] is None:
            return day
        t = dt.datetime(day.year, day.month, day.day, int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None
    zone = m[7] or "Z"
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t.date()


def py_clean(rows):
    """rows: (ingest_seq, review, rating, date, bank, app_name, source, review_id)."""
    rows = sorted(rows)
    kept = [r for r in rows if r[1] is not None and r[1].strip() != "" and r[2] is not None]
    kept = [(r, py_stars(r[2])) for r in kept]
    kept = [(r, s) for r, s in kept if s is not None]
    seen_ids, after_ids = set(), []
    for r, s in kept:
        if r[7] is not None:
            if r[7] in seen_ids:
                continue
            seen_ids.add(r[7])
        after_ids.append((r, s))
    seen_text, out = set(), []
    for r, s in after_ids:
        key = (r[1].strip().lower(), r[4])
        if key in seen_text:
            continue
        seen_text.add(key)
        day = py_day(r[3])
        if day is not None:
            out.append((r[0], r[1], s, day, r[4], r[6] if r[6] is not None else "Google Play"))
    return sorted(out)


# Made-up raw values mixing valid, dirty and duplicate-prone forms.
texts = st.sampled_from(["Good app", "good app ", " GOOD APP", "Slow", "\t", "", None, "Fine\nthanks", "ጥሩ"])
ratings = st.sampled_from(["5", " 3", "4.7", "5.5", "0", "abc", "", None, "1e0", "+2", "5."])
dates = st.sampled_from(
    ["2024-01-15", " 2024-06-01T23:30:00-05:00", "2024-02-30", "now", None, "2024-03-01 10:00:00Z", "01/02/2024"]
)
banks = st.sampled_from(["A", "B", "a "])
ids = st.sampled_from(["r1", "r2", "r3", None])
sources = st.sampled_from(["Google Play", None, ""])
raw_row = st.tuples(texts, ratings, dates, banks, sources, ids)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_row, max_size=30))
def test_cleaning_matches_python_and_ignores_partitioning(spark, rows):
    full = [(i + 1, t, r, d, b, "app", s, x) for i, (t, r, d, b, s, x) in enumerate(rows)]
    raw = spark.createDataFrame(full, SCHEMAS["raw_reviews"])
    want = py_clean(full)
    for parts in (1, 5):
        got = sorted(tuple(r) for r in cleaning.clean_reviews(raw.repartition(parts)).collect())
        assert got == want
    stats = cleaning.cleaning_stats(raw).collect()[0]
    assert stats.final_count == len(want) and stats.initial_count == len(full)
