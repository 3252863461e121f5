"""Ingest without a per-app target, and one row per review across feeds."""

from __future__ import annotations

import datetime as dt

from revlens.operators.releases import version_regressions
from revlens.sources.payloads import ingest_store_feeds
from revlens.sources.tables import SCHEMAS

LANDED = dt.datetime(2025, 1, 6)


def _tables(spark, ids):
    """Made-up payloads: every id in both feeds."""
    rows = [
        ("p1", feed, 1, i, name, None, f"text {name}", 4, "2024-01-01", 0, "1.0", LANDED)
        for feed in ("newest", "most_relevant")
        for i, name in enumerate(ids)
    ]
    apps = spark.createDataFrame([("A", "p1", "App", "A", None, 1)], SCHEMAS["bank_apps"])
    return spark.createDataFrame(rows, SCHEMAS["store_payloads"]), apps


def test_ingest_without_target_keeps_every_review(spark):
    payloads, apps = _tables(spark, [f"r{i}" for i in range(700)])
    raw = ingest_store_feeds(payloads, apps, target=None).collect()
    assert sorted(r.ingest_seq for r in raw) == list(range(1, 701))
    assert ingest_store_feeds(payloads, apps).count() == 550


def test_release_counts_a_review_in_both_feeds_once(spark):
    payloads, apps = _tables(spark, ["a", "b"])
    assert [r.reviews for r in version_regressions(payloads, apps).collect()] == [2]
