"""Ratings and different texts of any period, from stored summaries of single days.

A day's summary holds a bank's number of reviews, how often each rating was given
and a sketch of its texts. Summaries merge: those of a month give the month's
numbers, and those of late reviews join the summary of their day. Ratings are whole
stars, so their counts are small and quartiles exact; the sketch tells the number of
different texts to within about 1 % and knows a text that recurs on another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.functions.text import sql_strip, text_key
from revlens.sources.snapshots import Snapshots

SKETCH_BITS = 14
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
PERIODS = ("month", "quarter", "year")


def _merged(parts: DataFrame) -> DataFrame:
    """One summary per bank and day from rows ``bank, day, rating, n, texts``."""
    rated = F.filter(F.collect_list(F.when(F.col("rating").isNotNull(), F.struct("rating", "n"))), lambda r: r.isNotNull())
    return parts.groupBy("bank", "day").agg(
        F.sum("n").alias("reviews"), rated.alias("ratings"), F.hll_union_agg("texts", F.lit(False)).alias("texts")
    )


def daily_summaries(reviews: DataFrame) -> DataFrame:
    """``bank, day, reviews, ratings, texts`` of all reviews with a date; ``ratings`` lists each rating with its count."""
    # The sketch ignores the empty text, hence the mark in front.
    text = F.concat(F.lit("="), text_key("review_text"))
    parts = reviews.where("date IS NOT NULL").groupBy("bank", F.col("date").alias("day"), "rating").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(text, SKETCH_BITS).alias("texts")
    )
    return _merged(parts)


def combine(summaries: DataFrame) -> DataFrame:
    """Merge several summaries of the same bank and day into one."""
    counts = summaries.select("bank", "day", F.explode("ratings").alias("r")).groupBy("bank", "day", "r.rating").agg(F.sum("r.n").alias("n"))
    ratings = counts.groupBy("bank", "day").agg(F.collect_list(F.struct("rating", "n")).alias("ratings"))
    rest = summaries.groupBy("bank", "day").agg(F.sum("reviews").alias("reviews"), F.hll_union_agg("texts", F.lit(False)).alias("texts"))
    none = F.array().cast(summaries.schema["ratings"].dataType)
    return rest.join(ratings, ["bank", "day"], "left").select("bank", "day", "reviews", F.coalesce("ratings", none).alias("ratings"), "texts")


def store_summaries(store: Snapshots, reviews: DataFrame) -> None:
    """Replace the stored summaries by those of ``reviews``."""
    store.publish(days=daily_summaries(reviews))


def add_reviews(store: Snapshots, late: DataFrame) -> None:
    """Add reviews that arrived later to the stored summaries of their days."""
    store.publish(days=combine(store.read("days").unionByName(daily_summaries(late))))


def _numbers(days: DataFrame, keys: list[str]) -> DataFrame:
    """Reviews, ratings, quartiles and different texts of all days with equal ``keys``."""
    sums = days.groupBy(*keys).agg(
        F.sum("reviews").alias("reviews"), F.hll_sketch_estimate(F.hll_union_agg("texts", F.lit(False))).alias("distinct_texts")
    )
    counts = days.select(*keys, F.explode("ratings").alias("r")).groupBy(*keys, "r.rating").agg(F.sum("r.n").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_upto", F.sum("n").over(group.orderBy("rating"))).withColumn("_all", F.sum("n").over(group))
    at = lambda share: F.min(F.when(F.col("_upto") >= F.ceil(F.lit(share) * F.col("_all")), F.col("rating")))
    quartiles = ranked.groupBy(*keys).agg(F.sum("n").alias("ratings"), *(at(share).alias(name) for name, share in QUARTILES.items()))
    columns: list[str | Column] = [*keys, "reviews", F.coalesce("ratings", F.lit(0)).alias("ratings"), *QUARTILES, "distinct_texts"]
    return sums.join(quartiles, keys, "left").select(columns)


def calendar_periods(days: DataFrame) -> DataFrame:
    """One row per bank and month, quarter and year with reviews, from stored summaries."""
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in PERIODS))
    return _numbers(days.select("*", F.inline(starts)), ["bank", "period", "start"])


def date_range(days: DataFrame, first: str, last: str) -> DataFrame:
    """One row per bank for the days from ``first`` to ``last``, from stored summaries."""
    return _numbers(days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), ["bank"])


# -- reference SQL (DuckDB) ------------------------------------------------------

PERIOD_SUMMARY_SQL = f"""
WITH p AS (SELECT bank, unnest(['month', 'quarter', 'year']) AS period, date, rating, lower({sql_strip('review_text')}) AS text
           FROM scored_reviews WHERE date IS NOT NULL),
s AS (SELECT *, CAST(date_trunc(period, date) AS DATE) AS start FROM p)
SELECT bank, period, start, COUNT(*) AS reviews, COUNT(rating) AS ratings,
       list_sort(list(rating) FILTER (rating IS NOT NULL))[CAST(ceil(0.25 * COUNT(rating)) AS INT)] AS q25,
       list_sort(list(rating) FILTER (rating IS NOT NULL))[CAST(ceil(0.5 * COUNT(rating)) AS INT)] AS q50,
       list_sort(list(rating) FILTER (rating IS NOT NULL))[CAST(ceil(0.75 * COUNT(rating)) AS INT)] AS q75,
       COUNT(DISTINCT text) AS distinct_texts
FROM s GROUP BY ALL
"""
