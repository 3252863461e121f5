"""The numbers behind the charts of the insights report, as one long table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import metrics, tfidf

CHART_KEYWORDS = 12
BOX_NUMBERS = ["q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]


def chart_numbers(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One row ``(chart, bank, item, value)`` per number shown.

    Charts: ``sentiment`` (label shares), ``rating`` (box plots), ``themes``
    (most frequent themes), ``keywords`` (best TF-IDF terms) and ``trend``
    (negative share per month).
    """
    box = metrics.rating_distribution(reviews).select("bank", *[F.col(c).cast("double").alias(c) for c in BOX_NUMBERS])
    keywords = tfidf.group_keywords(reviews, ["bank"], "review_id", "review_text", stop_words, CHART_KEYWORDS)
    month = F.date_format("month", "yyyy-MM")
    charts = [
        _chart("sentiment", metrics.sentiment_mix(reviews), F.col("sentiment_label"), "pct"),
        _chart("rating", box.unpivot(["bank"], BOX_NUMBERS, "item", "value"), F.col("item"), "value"),
        _chart("themes", metrics.top_themes(reviews), F.col("theme"), "count"),
        _chart("keywords", keywords, F.col("term"), "score"),
        _chart("trend", metrics.monthly_negative_share(reviews), month, "neg_share"),
    ]
    return reduce(DataFrame.unionByName, charts)


def _chart(name: str, numbers: DataFrame, item: Column, value: str) -> DataFrame:
    return numbers.select(F.lit(name).alias("chart"), "bank", item.alias("item"), F.col(value).cast("double").alias("value"))
