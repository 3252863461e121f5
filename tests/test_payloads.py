"""Store-payload rules on rows built here: copies, id fallback, feed order, quota stop."""

from __future__ import annotations

import datetime as dt

from revlens.sources import payloads
from revlens.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)


def payload_rows(spark, rows):
    # (package_id, feed, position, reviewId, review_id, content, score, at)
    full = [(p, f, 0, pos, a, b, c, s, at, 0, "1.0", T0) for p, f, pos, a, b, c, s, at in rows]
    return spark.createDataFrame(full, SCHEMAS["store_payloads"])


def apps(spark):
    return spark.createDataFrame(
        [("X", "p.x", "App X", "X", "X Bank", 2), ("Y", "p.y", "App Y", "Y", None, 1)], SCHEMAS["bank_apps"]
    )


ROWS = [
    ("p.x", "most_relevant", 1, "id1", None, "dup in relevant", 5, "2024-01-01 10:00:00"),
    ("p.x", "newest", 2, "id1", None, "  first id1  ", 4, "2024-01-02T10:00:00Z"),
    ("p.x", "newest", 2, "id1", None, "  first id1  ", 4, "2024-01-02T10:00:00Z"),
    ("p.x", "newest", 3, "", "legacy", "legacy id", 3, ""),
    ("p.x", "newest", 4, None, None, None, 2, None),
    ("p.x", "most_relevant", 0, None, None, "no id", 1, "1727557763000"),
    ("p.y", "newest", 1, "id1", None, "other app", 5, "2024-02-02"),
]


def test_quota_walk(spark):
    df = payload_rows(spark, ROWS)
    got = [
        (r.package_id, r["rank"], r.feed, r.position, r.review_id)
        for r in payloads.ingest_quota(df, target=3).orderBy("package_id", "rank").collect()
    ]
    assert got == [
        ("p.x", 1, "newest", 2, "id1"),
        ("p.x", 2, "newest", 3, "legacy"),
        ("p.x", 3, "newest", 4, None),
        ("p.y", 1, "newest", 1, "id1"),
    ]


def test_store_feeds_order_and_mapping(spark):
    df = payload_rows(spark, ROWS)
    rows = payloads.ingest_store_feeds(df, apps(spark), target=10).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.bank, r.review_id) for r in rows] == [
        (1, "Y", "id1"),
        (2, "X", "id1"),
        (3, "X", "legacy"),
        (4, "X", None),
        (5, "X", None),
    ]
    assert rows[1].review == "first id1" and rows[1].date == "2024-01-02" and rows[1].source == "Google Play"
    assert rows[2].date is None and rows[3].review == "" and rows[3].date is None
    assert rows[4].date == "1727557763"


def test_union_keeps_both_feeds(spark):
    df = payload_rows(spark, ROWS)
    rows = payloads.union_feeds(df, apps(spark)).orderBy("ingest_seq").collect()
    assert [(r.bank, r.review_id) for r in rows] == [
        ("Y", "id1"),
        ("X", "id1"),
        ("X", "legacy"),
        ("X", None),
        ("X", None),
        ("X", "id1"),
    ]


def test_feed_overlap(spark):
    df = payload_rows(spark, ROWS)
    got = {r.package_id: r.asDict() for r in payloads.feed_overlap(df, apps(spark)).collect()}
    assert got["p.x"] == {
        "package_id": "p.x", "bank_label": "X", "newest_entries": 3, "relevant_entries": 2,
        "newest_ids": 2, "relevant_ids": 1, "shared_ids": 1, "id_less_entries": 2,
    }


def test_release_order_is_numeric(spark):
    from revlens.operators.releases import version_regressions

    rows = []
    for version, scores in (("1.9.0", [5] * 25), ("1.10.0", [1] * 25), ("1.2.0", [4] * 25)):
        for i, s in enumerate(scores):
            rows.append(("p.x", "newest", 0, len(rows), f"{version}-{i}", None, "t", s, "2024-01-01", 0, version, T0))
    df = spark.createDataFrame(rows, SCHEMAS["store_payloads"])
    got = {r.app_version: r for r in version_regressions(df, apps(spark)).collect()}
    assert got["1.9.0"].previous_version == "1.2.0"
    assert got["1.10.0"].previous_version == "1.9.0"
    assert got["1.10.0"].regression and not got["1.9.0"].regression
    assert got["1.10.0"].score_change == -4.0
