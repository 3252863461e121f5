"""Which features users of each bank ask for or complain about, by theme keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import NEGATIVE, label_is
from revlens.operators.themes import Taxonomy


def requests_and_complaints(reviews: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per bank, theme and keyword: mentioning reviews, their share, mean stars and negative share.

    A review mentions a keyword once if its lower-cased text contains it. The
    taxonomy is a small dimension compiled into the projection; each review
    also yields one entry without a keyword, so one aggregation gives both
    the mentions and the banks' sizes.
    """
    keywords = [
        F.struct(F.lit(theme).alias("theme"), F.lit(word).alias("keyword"))
        for _, theme, words in taxonomy.themes
        for word in words
    ]
    everything = F.struct(F.lit(None).cast("string").alias("theme"), F.lit(None).cast("string").alias("keyword"))
    text = reviews.select("bank", "rating", "sentiment_label", F.coalesce(F.lower("review_text"), F.lit("")).alias("_text"))
    mentioned = F.filter(
        F.array(everything, *keywords), lambda k: k["keyword"].isNull() | F.col("_text").contains(k["keyword"])
    )
    counts = (
        text.select("bank", "rating", "sentiment_label", F.explode_outer(mentioned).alias("_k"))
        .groupBy("bank", "_k.theme", "_k.keyword")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("avg_rating"),
            F.count_if(label_is("sentiment_label", NEGATIVE)).alias("_negative"),
        )
    )
    bank = Window.partitionBy("bank")
    sized = counts.withColumn("_reviews", F.max(F.when(F.col("keyword").isNull(), F.col("mentions"))).over(bank))
    order = Window.partitionBy("bank", "theme").orderBy(F.col("mentions").desc(), F.col("keyword"))
    return sized.filter(F.col("keyword").isNotNull()).select(
        "bank",
        "theme",
        "keyword",
        F.row_number().over(order).cast("int").alias("rank"),
        "mentions",
        (F.lit(100.0) * F.col("mentions") / F.col("_reviews")).alias("pct_mentions"),
        "avg_rating",
        (F.lit(100.0) * F.col("_negative") / F.col("mentions")).alias("pct_negative"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

REQUESTS_AND_COMPLAINTS_SQL = """
WITH k AS (SELECT DISTINCT theme, keyword FROM theme_keywords),
b AS (SELECT bank, COUNT(*) AS n FROM scored_reviews GROUP BY bank),
m AS (SELECT bank, theme, keyword, COUNT(*) AS mentions, AVG(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
             COUNT(*) FILTER (WHERE lower(sentiment_label) = 'negative') AS negative
      FROM scored_reviews JOIN k ON contains(lower(review_text), keyword) GROUP BY bank, theme, keyword)
SELECT bank, theme, keyword,
       CAST(row_number() OVER (PARTITION BY bank, theme ORDER BY mentions DESC, keyword) AS INTEGER) AS rank,
       CAST(mentions AS BIGINT) AS mentions, 100.0 * mentions / n AS pct_mentions, avg_rating,
       100.0 * negative / mentions AS pct_negative
FROM m JOIN b USING (bank)
"""
