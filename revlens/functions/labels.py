"""Three-way sentiment labels from ratings, lexicon compounds and classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import _col

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"

# A compound at or beyond +-0.05 is polar.
COMPOUND_THRESHOLD = 0.05
# Binary-classifier scores inside [0.45, 0.55] are treated as undecided.
NEUTRAL_BAND = (0.45, 0.55)


def rating_sentiment(rating) -> Column:
    """4 stars and up is positive, 2 and down negative, anything else (NULL too) neutral."""
    r = _col(rating)
    return F.when(r >= 4, F.lit(POSITIVE)).when(r <= 2, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))


def compound_label(compound) -> Column:
    """Label of a lexicon compound; NULL stays NULL."""
    c = _col(compound)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c >= COMPOUND_THRESHOLD, F.lit(POSITIVE))
        .when(c <= -COMPOUND_THRESHOLD, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def compound_score(compound) -> Column:
    """Confidence of a compound: min(|c|, 1) when polar, 1 - |c| when neutral."""
    c = _col(compound)
    polar = (c >= COMPOUND_THRESHOLD) | (c <= -COMPOUND_THRESHOLD)
    return F.when(polar, F.least(F.abs(c), F.lit(1.0))).otherwise(F.lit(1.0) - F.abs(c))


def classifier_sentiment(label, score) -> Column:
    """Three-way label of a binary classifier's (label, score).

    Scores within the neutral band are neutral; otherwise a label containing
    ``POS`` in any case is positive and anything else negative. NULL label or
    score gives NULL.
    """
    lab, sc = _col(label), _col(score)
    return (
        F.when(lab.isNull() | sc.isNull(), F.lit(None).cast("string"))
        .when(sc.between(*NEUTRAL_BAND), F.lit(NEUTRAL))
        .when(F.upper(lab).contains("POS"), F.lit(POSITIVE))
        .otherwise(F.lit(NEGATIVE))
    )


def label_is(label, value: str) -> Column:
    """Case-insensitive label test that treats NULL as no match."""
    return F.coalesce(F.lower(_col(label)) == F.lit(value), F.lit(False))


# -- reference SQL (DuckDB) ------------------------------------------------------

RATING_SENTIMENT_SQL = """
SELECT review_id, rating,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS label
FROM scored_reviews
"""

COMPOUND_SENTIMENT_SQL = """
SELECT review_id, vader_compound AS compound,
       CASE WHEN vader_compound IS NULL THEN NULL WHEN vader_compound >= 0.05 THEN 'positive'
            WHEN vader_compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS label,
       CASE WHEN vader_compound >= 0.05 OR vader_compound <= -0.05 THEN least(abs(vader_compound), 1.0)
            ELSE 1.0 - abs(vader_compound) END AS score
FROM scored_reviews
"""

CLASSIFIER_SENTIMENT_SQL = """
SELECT review_id, label, score,
       CASE WHEN label IS NULL OR score IS NULL THEN NULL WHEN score BETWEEN 0.45 AND 0.55 THEN 'neutral'
            WHEN contains(upper(label), 'POS') THEN 'positive' ELSE 'negative' END AS sentiment
FROM classifier_scores
"""
