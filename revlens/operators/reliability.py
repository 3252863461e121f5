"""How far sentiment labels can be trusted: against the lexicon and against the stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import (
    CLASSIFIER_SENTIMENT_SQL,
    COMPOUND_SENTIMENT_SQL,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    classifier_sentiment,
    compound_label,
    rating_sentiment,
)

LATIN_LETTER = "[A-Za-z]"
ETHIOPIC_CHARACTER = "[\\u1200-\\u137F]"


def model_agreement(classifier_scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Agreement of the classifier with the lexicon per model version and bank, with Cohen's kappa.

    Every classifier row is one comparison. Rows without a sentiment on either
    side, or without a review, are left out. ``kappa`` is NULL when both sides
    give one and the same sentiment throughout.
    """
    model = classifier_scores.select("review_id", "model_version", classifier_sentiment("label", "score").alias("_model"))
    lexicon = reviews.select("review_id", "bank", compound_label("vader_compound").alias("_lexicon"))
    pairs = model.filter(F.col("_model").isNotNull()).join(lexicon.filter(F.col("_lexicon").isNotNull()), "review_id")
    sides = (POSITIVE, NEUTRAL, NEGATIVE)
    counts = pairs.groupBy("model_version", "bank").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("_model") == F.col("_lexicon")).alias("agreed"),
        F.count_if(F.col("_model").isin(POSITIVE, NEGATIVE) & F.col("_lexicon").isin(POSITIVE, NEGATIVE)
                   & (F.col("_model") != F.col("_lexicon"))).alias("opposed"),
        *[F.count_if(F.col(side) == s).alias(f"{side}_{s}") for side in ("_model", "_lexicon") for s in sides],
    )

    def times(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    chance = sum((times(f"_model_{s}", f"_lexicon_{s}") for s in sides[1:]), times("_model_positive", "_lexicon_positive"))
    above = (times("compared", "agreed") - chance).cast("double")
    room = (times("compared", "compared") - chance).cast("double")
    return counts.select(
        "model_version",
        "bank",
        "compared",
        "agreed",
        "opposed",
        (F.col("agreed") / F.col("compared")).alias("agreement"),
        F.try_divide(above, room).alias("kappa"),
    )


def script_of(text) -> Column:
    """``latin``, ``ethiopic``, ``mixed`` (both) or ``other`` (neither, also for NULL)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    latin, ethiopic = text.rlike(LATIN_LETTER), text.rlike(ETHIOPIC_CHARACTER)
    return (
        F.when(latin & ethiopic, F.lit("mixed"))
        .when(latin, F.lit("latin"))
        .when(ethiopic, F.lit("ethiopic"))
        .otherwise(F.lit("other"))
    )


def language_reliability(reviews: DataFrame) -> DataFrame:
    """Per bank and script, how often the stored label says what the stars say."""
    judged = F.col("rating").between(1, 5) & F.col("sentiment_label").isNotNull()
    matched = judged & (F.lower("sentiment_label") == rating_sentiment("rating"))
    counts = reviews.groupBy("bank", script_of("review_text").alias("script")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(judged).alias("judged"), F.count_if(matched).alias("matched")
    )
    return counts.withColumn("match_share", F.try_divide(F.col("matched"), F.col("judged")))


# -- reference SQL (DuckDB) ------------------------------------------------------

MODEL_AGREEMENT_SQL = f"""
WITH m AS ({CLASSIFIER_SENTIMENT_SQL.replace("SELECT review_id,", "SELECT review_id, model_version,")}),
l AS ({COMPOUND_SENTIMENT_SQL}),
p AS (SELECT model_version, bank, m.sentiment AS a, l.label AS b
      FROM m JOIN l USING (review_id) JOIN scored_reviews USING (review_id)
      WHERE m.sentiment IS NOT NULL AND l.label IS NOT NULL),
c AS (SELECT model_version, bank, COUNT(*) AS n, COUNT(*) FILTER (WHERE a = b) AS same,
             COUNT(*) FILTER (WHERE a <> b AND a <> 'neutral' AND b <> 'neutral') AS opposed,
             COUNT(*) FILTER (WHERE a = 'positive') * COUNT(*) FILTER (WHERE b = 'positive')
             + COUNT(*) FILTER (WHERE a = 'neutral') * COUNT(*) FILTER (WHERE b = 'neutral')
             + COUNT(*) FILTER (WHERE a = 'negative') * COUNT(*) FILTER (WHERE b = 'negative') AS s
      FROM p GROUP BY model_version, bank)
SELECT model_version, bank, CAST(n AS BIGINT) AS compared, CAST(same AS BIGINT) AS agreed,
       CAST(opposed AS BIGINT) AS opposed, same / n AS agreement, (n * same - s) / NULLIF(n * n - s, 0) AS kappa
FROM c
"""

LANGUAGE_RELIABILITY_SQL = """
WITH r AS (SELECT *, COALESCE(regexp_matches(review_text, '[A-Za-z]'), false) AS latin,
                  COALESCE(regexp_matches(review_text, '[\\x{1200}-\\x{137F}]'), false) AS ethiopic
           FROM scored_reviews),
j AS (SELECT bank, CASE WHEN latin AND ethiopic THEN 'mixed' WHEN latin THEN 'latin' WHEN ethiopic THEN 'ethiopic'
                        ELSE 'other' END AS script,
             rating BETWEEN 1 AND 5 AND sentiment_label IS NOT NULL AS judged,
             lower(sentiment_label) = CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral'
                                           ELSE 'negative' END AS same FROM r)
SELECT bank, script, CAST(COUNT(*) AS BIGINT) AS reviews, CAST(COUNT(*) FILTER (WHERE judged) AS BIGINT) AS judged,
       CAST(COUNT(*) FILTER (WHERE judged AND same) AS BIGINT) AS matched,
       COUNT(*) FILTER (WHERE judged AND same) / NULLIF(COUNT(*) FILTER (WHERE judged), 0) AS match_share
FROM j GROUP BY bank, script
"""
