"""Period numbers from daily summaries against exact ones, and late reviews."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import periods
from revlens.session import fresh_dir
from revlens.sources.snapshots import Snapshots
from tests.compare import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_match_exact_numbers(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    result = jobs.period_summary(spark, data_dir)
    columns, rows = duckdb_rows(data_dir, periods.PERIOD_SUMMARY_SQL)
    assert columns == result.columns
    got = {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()}
    want = {r[:3]: r[3:] for r in rows}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert got[key][:-1] == exact[:-1], key
        assert abs(got[key][-1] - exact[-1]) <= 0.05 * exact[-1], key


def test_late_reviews_and_any_range(spark, data_root):
    reviews = spark.read.parquet(os.path.join(data_root, "sf0.001", "scored_reviews.parquet"))
    late = F.col("review_id") % 5 == 0
    store = Snapshots(spark, fresh_dir(spark, "tests", "days"))
    periods.store_summaries(store, reviews.where(~late))
    periods.add_reviews(store, reviews.where(late))
    days = store.read("days")
    assert days.count() == days.select("bank", "day").distinct().count()
    whole = periods.daily_summaries(reviews)
    for found, want in (
        (periods.calendar_periods(days), periods.calendar_periods(whole)),
        (periods.date_range(days, "2023-03-05", "2023-04-20"), periods.date_range(whole, "2023-03-05", "2023-04-20")),
    ):
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_periods_of_odd_rows(spark):
    # Made-up reviews: an empty text, a text that recurs on another day, no rating, no date.
    rows = [("A", "", 5, "2024-02-01"), ("A", "Fine ", None, "2024-02-01"), ("A", "fine", 1, "2024-02-09"),
            ("A", None, 4, "2024-03-01"), ("a", "x", None, "2024-03-01"), ("A", "y", 2, None)]
    df = spark.createDataFrame(rows, "bank string, review_text string, rating int, date string").withColumn("date", F.col("date").cast("date"))
    got = {(r.bank, r.period, str(r.start)): tuple(r)[3:] for r in periods.calendar_periods(periods.daily_summaries(df)).collect()}
    assert got["A", "month", "2024-02-01"] == (3, 2, 1, 1, 5, 2)
    assert got["A", "year", "2024-01-01"] == (4, 3, 1, 4, 5, 2)
    assert got["a", "quarter", "2024-01-01"] == (1, 0, None, None, None, 1)
    assert periods.calendar_periods(periods.daily_summaries(df.limit(0))).count() == 0
