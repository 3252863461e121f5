"""Edge cases of the cleaning, labelling, loading and interchange rules, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.functions import labels
from revlens.functions.parsing import parse_stars, utc_day
from revlens.functions.text import is_blank, normalize_text
from revlens.operators import cleaning, insights, metrics, warehouse
from revlens.operators.ordering import dense_sequence
from revlens.sources import stage_csv
from revlens.sources.tables import SCHEMAS

RAW = SCHEMAS["raw_reviews"]


def raw_rows(spark, rows):
    full = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW)


def test_parse_stars(spark):
    cases = {"4.7": 4, "5.0": 5, "1e0": 1, " 3": 3, "5": 5, "5.5": None, "0": None, "6": None,
             "abc": None, "N/A": None, "": None, "5d": None, "0.9": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.s for r in df.select("r", parse_stars("r").alias("s")).collect()}
    assert got == cases


def test_utc_day(spark):
    cases = {
        "2024-06-01T23:30:00-05:00": dt.date(2024, 6, 2),
        "2024-06-01T12:00:00Z": dt.date(2024, 6, 1),
        " 2023-12-25 ": dt.date(2023, 12, 25),
        "2024-01-05 10:00:00.250": dt.date(2024, 1, 5),
        "2024-02-30": None,
        "now": None,
        "N/A": None,
        "06/01/2024": None,
        "0000-00-00": None,
        "invalid": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.day for r in df.select("d", utc_day("d").alias("day")).collect()}
    assert got == cases


def test_blank_and_normalize(spark):
    df = spark.createDataFrame([("\t \n",), ("　 ",), ("x",), (None,)], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, False, True]
    df = spark.createDataFrame([("Check https://x.example for help",), ("ጥሩ ነው",), (None,), ("It's  OK!!",)], "t string")
    got = [r.n for r in df.select(normalize_text("t").alias("n")).collect()]
    assert got == ["check for help", "", "", "it's ok"]
    again = df.select(normalize_text("t").alias("n")).select(normalize_text("n").alias("n"))
    assert [r.n for r in again.collect()] == got


def test_cleaning_order_and_counters(spark):
    # (review, rating, date, bank, app_name, source, review_id)
    raw = raw_rows(
        spark,
        [
            (None, "3", "2023-06-30", "K", "k", None, "k1"),
            ("Card blocked abroad", "0", "2023-07-02", "K", "k", None, "k2"),
            ("Card blocked abroad", "1.0", "2023-07-02T23:30:00-05:00", "K", "k", None, "k3"),
            ("CARD BLOCKED ABROAD", "2", "2023-07-09", "L", "l", "web", "k4"),
            ("Statement as a file, finally", "4", "30.07.2023", "L", "l", "web", "k5"),
            ("\u3000card blocked abroad", "1", "2023-08-01", "K", "k", None, None),
            ("Fees are listed up front", "5", "2023-08-11", "L", "l", None, "k3"),
            ("Opens fast on my old phone", "5", "2023-08-12", "M", "m", "web", "k2"),
            ("Opens fast on my old phone", "5", "2023-08-12", "M", "m", "web", "k6"),
            ("Widget shows the balance", "", "2023-08-13", "M", "m", "web", "k7"),
            ("Widget shows the balance", " 4", " 2023-08-14 ", "M", "m", "web", None),
        ],
    )
    clean = {r.ingest_seq: r for r in cleaning.clean_reviews(raw).collect()}
    assert {i: (r.rating, r.date, r.source) for i, r in clean.items()} == {
        3: (1, dt.date(2023, 7, 3), "Google Play"), 4: (2, dt.date(2023, 7, 9), "web"),
        8: (5, dt.date(2023, 8, 12), "web"), 11: (4, dt.date(2023, 8, 14), "web"),
    }
    reasons = {r.ingest_seq: r.reason for r in cleaning.cleaning_rejects(raw).collect()}
    assert reasons == {1: "missing", 2: "invalid_rating", 5: "invalid_date", 6: "duplicate_text",
                       7: "duplicate_id", 9: "duplicate_text", 10: "invalid_rating"}
    stats = cleaning.cleaning_stats(raw).collect()[0].asDict()
    assert stats == {
        "initial_count": 11, "dropped_missing_review": 1, "dropped_missing_rating": 0,
        "dropped_invalid_rating": 2, "duplicates_removed": 3, "dropped_invalid_date": 1,
        "final_count": 4, "missing_pct": 63.64,
    }


def test_cleaning_empty_input(spark):
    raw = spark.createDataFrame([], RAW)
    assert cleaning.clean_reviews(raw).count() == 0
    stats = cleaning.cleaning_stats(raw).collect()[0]
    assert stats.initial_count == 0 and stats.final_count == 0 and stats.missing_pct == 0.0


def test_dense_ids_of_dense_and_hashed_keys(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("lead"), F.xxhash64("id").alias("hashed"), F.lit("x").alias("_rows"))
    for partitions in (1, 13):
        rows = dense_sequence(df.repartition(partitions), ["lead", "hashed"], "rid").collect()
        assert [r.rid for r in sorted(rows, key=lambda r: (r.lead, r.hashed))] == list(range(1, 5001))
    assert dense_sequence(df.limit(0), ["hashed"], "rid").count() == 0


def test_label_mappings(spark):
    df = spark.createDataFrame([(5,), (4,), (3,), (2,), (1,), (0,), (6,), (None,)], "r int")
    assert [r.l for r in df.select(labels.rating_sentiment("r").alias("l")).collect()] == [
        "positive", "positive", "neutral", "negative", "negative", "negative", "positive", "neutral"]
    df = spark.createDataFrame([(0.8,), (-0.6,), (0.01,), (0.05,), (-0.05,), (0.0,), (None,)], "c double")
    got = [(r.l, r.s) for r in df.select(labels.compound_label("c").alias("l"), labels.compound_score("c").alias("s")).collect()]
    assert got == [("positive", 0.8), ("negative", 0.6), ("neutral", 0.99), ("positive", 0.05),
                   ("negative", 0.05), ("neutral", 1.0), (None, None)]
    df = spark.createDataFrame([("POSITIVE", 0.92), ("NEGATIVE", 0.88), ("POSITIVE", 0.5), ("pos", 0.45),
                                ("pos", 0.55), ("pos", 0.551), (None, 0.9), ("Negative", None)], "l string, s double")
    got = [r.x for r in df.select(labels.classifier_sentiment("l", "s").alias("x")).collect()]
    assert got == ["positive", "negative", "neutral", "neutral", "neutral", "positive", None, None]


def _scored(spark, rows):
    schema = SCHEMAS["scored_reviews"]
    full = [(i + 1, text, label, 0.9, theme, bank, rating, dt.date(2024, 1, 1), 0.1)
            for i, (bank, rating, label, theme, text) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_insights_small_frame(spark):
    frame = [
        (5, "positive", "Customer Support", "branch chat solved it in minutes"),
        (5, "positive", "Customer Support", "agent rang me back the same evening"),
        (4, "positive", "Customer Support", "polite hotline"),
        (5, "positive", "UI & Design", "large buttons, my father manages alone"),
        (3, "neutral", "General Feedback", "does what it says"),
        (2, "negative", "Transaction Performance", "standing order left a day late"),
        (1, "negative", "Transaction Performance", "payment stuck on pending all week"),
        (1, "negative", "Transaction Performance", "statement took an hour"),
        (1, "negative", "UI & Design", "grey text on grey"),
        (3, "negative", "Transaction Performance", "waits forever after the pin"),
    ]
    df = _scored(spark, [(b, *r) for b in ("NORTH", "SOUTH") for r in frame])
    summary = {r.bank: r for r in metrics.cross_bank_summary(df).collect()}
    assert summary["NORTH"].n == 10 and summary["NORTH"].avg_rating == pytest.approx(3.0)
    assert (summary["NORTH"].pct_positive, summary["NORTH"].pct_neutral) == (0.4, 0.1)
    box = {r.bank: r for r in metrics.rating_distribution(df).collect()}["SOUTH"]
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.outliers) == (1.25, 3.0, 4.75, 1, 5, 0)
    dp = {(r.bank, r.kind, r["rank"]): r for r in insights.drivers_and_pains(df, []).collect()}
    assert dp[("NORTH", "pain", 1)].theme == "Transaction Performance"
    assert dp[("NORTH", "pain", 1)].share_of_segment == pytest.approx(4 / 5)
    assert dp[("NORTH", "driver", 1)].theme == "Customer Support"
    assert dp[("NORTH", "driver", 2)].theme == "UI & Design"
    recs = sorted((r.seq, r.text) for r in insights.recommendations(df, []).collect() if r.bank == "NORTH")
    assert [s for s, _ in recs] == [1, 2]
    assert "~80%" in recs[0][1] and "(n=4)" in recs[0][1]
    assert "~20%" in recs[1][1]


def test_recommendation_fallback_and_half_even(spark):
    rows = [("X", 1, "negative", "A", "t")] + [("X", 1, "negative", "B", "t")] * 7
    df = _scored(spark, rows)
    texts = sorted((r.seq, r.text) for r in insights.recommendations(df, []).collect())
    assert "~88%" in texts[0][1] and "~12%" in texts[1][1]
    one = _scored(spark, [("Y", 5, "positive", "A", "t")])
    texts = [r.text for r in insights.recommendations(one, []).collect()]
    assert len(texts) == 1 and texts[0].startswith("Instrument key flows")


def test_warehouse_failed_load_keeps_old_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    apps = spark.createDataFrame([("A", "p.a", "App A", "A", None, 1)], SCHEMAS["bank_apps"])
    wh = warehouse.Warehouse(spark, root)
    wh.ensure_tables()
    good = _scored(spark, [("A", 5, "positive", "UI", "ok")])
    assert wh.load(good, apps).rows_written == 1
    bad = _scored(spark, [("A", 4, "positive", "UI", "x"), ("Z ", 4, "positive", "UI", "y")])
    with pytest.raises(warehouse.UnknownBanksError) as err:
        wh.load(bad, apps)
    assert err.value.labels == ["Z "]
    assert [r.review_text for r in wh.read("reviews").collect()] == ["ok"]
    wh.ensure_tables()
    assert wh.read("banks").count() == 1
    # The bank table is written before the review table fails; neither may change.
    broken = good.withColumn("review_text", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        wh.load(broken, apps.withColumn("app_name", F.lit("Renamed")))
    assert [r.app_name for r in wh.read("banks").collect()] == ["App A"]
    assert [r.review_text for r in wh.read("reviews").collect()] == ["ok"]
    # A second load replaces the first, also through a newly opened warehouse.
    wh.load(_scored(spark, [("A", 2, "negative", "UI", "new")] * 2), apps)
    again = warehouse.Warehouse(spark, root)
    again.ensure_tables()
    assert [r.review_text for r in again.read("reviews").collect()] == ["new", "new"]


def test_conform_requires_columns(spark):
    apps = spark.createDataFrame([("A", "p.a", "App A", "A", None, 1)], SCHEMAS["bank_apps"])
    df = spark.createDataFrame([(1, "t", "A", 5)], "review_id bigint, review_text string, bank string, rating int")
    with pytest.raises(ValueError, match="date"):
        warehouse.conform_for_load(df, apps)
    df = df.withColumn("date", F.lit(None).cast("date"))
    row = warehouse.conform_for_load(df, apps).collect()[0]
    assert row.sentiment_label is None and row.source == "Google Play" and row.bank_id == 1


def test_csv_round_trip_keeps_text(spark):
    # Made-up review texts with quotes, separators, newlines, tabs, outer spaces and emoji.
    texts = ['say "hi", ok', "line one\nline two", "\ttabbed ", "  spaced  ", "emoji 👍 ጥሩ", "", None, 'a""b']
    raw = raw_rows(spark, [(t, "5", "2024-01-01", "A", "a", None, "x") for t in texts])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "raw")
    stage_csv.write_stage_csv(raw.repartition(3), path)
    back = {r.ingest_seq: r.review for r in stage_csv.read_stage_csv(spark, path, RAW).collect()}
    assert back == {i + 1: (t if t else None) for i, t in enumerate(texts)}
    with pytest.raises(Exception):
        stage_csv.read_stage_csv(spark, path + "-missing", RAW).collect()


def test_null_ids_can_collapse(spark):
    raw = raw_rows(
        spark,
        [
            ("one", "5", "2024-01-01", "A", "a", None, None),
            ("two", "5", "2024-01-01", "A", "a", None, None),
            ("three", "5", "2024-01-01", "A", "a", None, "r1"),
        ],
    )
    assert cleaning.clean_reviews(raw).count() == 3
    assert sorted(r.ingest_seq for r in cleaning.clean_reviews(raw, null_ids="collapse").collect()) == [1, 3]
    with pytest.raises(ValueError):
        cleaning.dedup_by_id(raw, null_ids="drop")


def test_csv_na_values(spark):
    raw = raw_rows(spark, [("N/A", "N/A", "2024-01-01", "A", "a", None, "x")])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "raw")
    stage_csv.write_stage_csv(raw, path)
    plain = stage_csv.read_stage_csv(spark, path, RAW).collect()[0]
    marked = stage_csv.read_stage_csv(spark, path, RAW, na_values=("N/A",)).collect()[0]
    assert plain.review == "N/A" and marked.review is None and marked.rating is None and marked.date == "2024-01-01"
