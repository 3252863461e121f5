"""Streaming jobs: results independent of batch boundaries and restarts, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from revlens.operators import cleaning, metrics
from revlens.sources.tables import SCHEMAS
from revlens.streaming import jobs as streams
from tests.compare import normalized

RAW = SCHEMAS["raw_reviews"]

ROWS = [
    ("Great app", "5", "2024-01-15", "A", "a", None, "r1"),
    ("great app ", "5", "2024-01-16", "A", "a", "store", "r2"),
    ("First copy, bad date", "3", "invalid", "B", "b", "store", "r3"),
    ("Slow", "abc", "2024-03-10", "B", "b", "store", "r4"),
    ("Other", "4", "2024-03-10", "A", "a", "store", "r1"),
    ("first copy, bad date", "3", "2024-05-05", "B", "b", "store", None),
    ("Fine", "4", "2024-05-06", "B", "b", "store", None),
    ("   ", "4", "2024-05-06", "B", "b", "store", "r9"),
    ("Great app", "5", "2024-06-01", "C", "c", "store", "r10"),
]


def _land(spark, folder, rows, start):
    df = spark.createDataFrame([(start + i, *r) for i, r in enumerate(rows)], RAW)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_clean_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, landing, ROWS[:3], 1)
    _land(spark, landing, ROWS[3:5], 4)
    streams.start_clean_stream(spark, landing, out, ckpt).awaitTermination()
    first = streams.read_clean(spark, out).count()
    _land(spark, landing, ROWS[5:], 6)
    streams.start_clean_stream(spark, landing, out, ckpt).awaitTermination()
    streams.start_clean_stream(spark, landing, out, ckpt).awaitTermination()
    whole = spark.createDataFrame([(1 + i, *r) for i, r in enumerate(ROWS)], RAW)
    want = normalized(cleaning.clean_reviews(whole).collect())
    got = normalized(streams.read_clean(spark, out).collect())
    assert got == want
    assert first <= len(want)
    assert sorted(r[0] for r in got) == [1, 7, 9]


def test_later_batches_read_no_earlier_results(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, landing, ROWS[:5], 1)
    streams.start_clean_stream(spark, landing, out, ckpt).awaitTermination()
    os.rename(f"{out}/reviews", f"{root}/earlier")  # a folder that this test made
    _land(spark, landing, ROWS[4:5], 10)
    query = streams.start_clean_stream(spark, landing, out, ckpt)
    query.awaitTermination()
    assert query.exception() is None
    touched = spark.read.parquet(f"{out}/reviews")
    assert [(r._key, r._first.ingest_seq) for r in touched.collect()] == [("=r1", 1)]


def test_sentiment_summary_stream_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    schema = SCHEMAS["scored_reviews"]
    rows = [
        (i, "t", label, score, "UI", bank, 5, dt.date(2024, 1 + i % 3, 1), 0.0)
        for i, (bank, label, score) in enumerate(
            [("A", "positive", 0.9), ("A", "negative", 0.8), ("B", None, None), ("B", "Positive", 0.7), ("A", "neutral", 0.6)]
        )
    ]
    df = spark.createDataFrame(rows, schema)
    df.filter("review_id < 2").coalesce(1).write.parquet(landing)
    streams.start_sentiment_by_bank_stream(spark, landing, out, ckpt).awaitTermination()
    df.filter("review_id >= 2").coalesce(1).write.mode("append").parquet(landing)
    streams.start_sentiment_by_bank_stream(spark, landing, out, ckpt).awaitTermination()
    streams.start_sentiment_by_bank_stream(spark, landing, out, ckpt).awaitTermination()
    got = normalized(streams.read_sentiment_by_bank(spark, out).collect())
    want = normalized(metrics.sentiment_by_bank(df).select(*streams.read_sentiment_by_bank(spark, out).columns).collect())
    assert got == want


def test_current_reviews_keep_the_newest_version(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    # Made-up payloads: the second landing brings an older version of r1 and a revision of r2.
    landings = [
        [("r1", "now fine", 4, "2024-03-02"), ("r2", "slow", 2, None), ("", "no id", 1, "2024-03-01")],
        [("r1", "broken", 1, "2024-02-01"), ("r2", None, 5, "2024-03-05"), ("r3", "new", 3, "2024-03-05")],
    ]
    for day, rows in enumerate(landings, 1):
        landed = dt.datetime(2024, 4, day)
        payloads = [("app", "newest", 0, i, rid, None, text, stars, at, 0, "1.0", landed) for i, (rid, text, stars, at) in enumerate(rows)]
        df = spark.createDataFrame(payloads, SCHEMAS["store_payload_history"])
        df.union(df).write.mode("append").parquet(landing)
        streams.start_current_reviews_stream(spark, landing, out, ckpt).awaitTermination()
    got = {r.review_id: (r.review, r.rating, r.first_rating, r.revisions) for r in streams.read_current_reviews(spark, out).collect()}
    assert got == {"r1": ("now fine", 4, 1, 1), "r2": (None, 5, 2, 0), "r3": ("new", 3, 3, 0)}
