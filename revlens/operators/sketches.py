"""One-pass summaries for very large review tables.

* Rating quartiles with ``percentile_approx`` (a mergeable quantile summary per
  bank, rank error below ``1/accuracy``).
* Distinct review texts with ``approx_count_distinct`` (HyperLogLog++).
* Frequent words per bank: an exact partial-then-final count of
  ``(bank, term)`` pairs, then the support threshold. Map-side combining keeps
  the shuffle to the distinct pairs per partition, and exact counts satisfy
  any count-error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text, text_key, word_tokens

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
TERM_SUPPORT = 0.01


def approx_rating_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate rating quartiles per bank; ``n`` is exact."""
    q = df.filter(F.col("rating").isNotNull()).groupBy("bank").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "bank",
        "n",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def approx_distinct_texts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per bank: rows with text and an estimate of distinct case-folded, stripped texts."""
    return (
        df.filter(F.col("review_text").isNotNull())
        .groupBy("bank")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.approx_count_distinct(text_key("review_text"), rsd).alias("distinct_texts"),
        )
    )


def frequent_terms(df: DataFrame, stop_words: Sequence[str], support: float = TERM_SUPPORT) -> DataFrame:
    """Per bank, every word whose count exceeds ``support`` of the bank's word total."""
    tokens = F.filter(word_tokens(normalize_text("review_text")), lambda t: ~t.isin(*stop_words))
    words = df.select("bank", F.explode_outer(tokens).alias("term")).filter(F.col("term").isNotNull())
    counts = words.groupBy("bank", "term").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy("bank"))
    return (
        counts.withColumn("_total", total)
        .filter(F.col("est_count") > F.lit(support) * F.col("_total"))
        .select("bank", "term", "est_count")
    )
