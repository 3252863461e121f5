"""A binary sentiment classifier trained on the reviews' own stars.

For users without a pretrained model: a logistic regression over hashed words
and word pairs of the whole text, fitted by Spark over all labelled reviews.
Four and five stars teach *positive*, one and two *negative*; other ratings and
blank texts teach nothing. The model is one vector of ``FEATURES`` weights,
whatever the number of reviews.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import is_blank
from revlens.operators.model import Scorer

FEATURES = 1 << 17
REGULARIZATION = 0.01
ITERATIONS = 30
FOLDS = 2


def star_label(rating) -> Column:
    """1.0 for four or five stars, 0.0 for one or two, NULL otherwise."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r.isin(4, 5), F.lit(1.0)).when(r.isin(1, 2), F.lit(0.0))


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    words = df.withColumn("_words", F.regexp_extract_all(text, F.lit("[\\p{L}\\p{M}\\p{N}']+"), 0))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    terms = words.withColumn("_terms", F.concat("_words", pairs)).drop("_words")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_features").transform(terms).drop("_terms")


def fit(df: DataFrame, text_col: str, rating_col: str) -> LogisticRegressionModel:
    """Fit the classifier on every labelled review with text.

    Without any such review there is nothing to learn and the fit fails with a
    ``ValueError``. With one class only, that class is always predicted.
    """
    labelled = df.select(text_col, star_label(rating_col).alias("_star")).filter(
        F.col("_star").isNotNull() & ~is_blank(text_col)
    )
    if labelled.isEmpty():
        raise ValueError("no review with text and 1, 2, 4 or 5 stars to learn from")
    model = LogisticRegression(
        featuresCol="_features", labelCol="_star", regParam=REGULARIZATION, maxIter=ITERATIONS, family="binomial"
    )
    return model.fit(_with_features(labelled, text_col).select("_features", "_star"))


def load(path: str) -> LogisticRegressionModel:
    """A classifier saved with ``model.save(path)``."""
    return LogisticRegressionModel.load(path)


def scorer(model: LogisticRegressionModel) -> Scorer:
    """Make a fitted classifier usable wherever a sentiment model is expected."""

    def score(df: DataFrame, text_col: str) -> DataFrame:
        bare = model.copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
        scored = bare.transform(_with_features(df, text_col)).withColumn("_p", vector_to_array("_probability")[1])
        return (
            scored.withColumn("model_label", F.when(F.col("_p") >= 0.5, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")))
            .withColumn("model_score", F.greatest(F.col("_p"), F.lit(1.0) - F.col("_p")))
            .drop("_features", "_probability", "_p")
        )

    return score


def held_out_sentiment(df: DataFrame, id_col: str, text_col: str, rating_col: str, folds: int = FOLDS) -> DataFrame:
    """Label and confidence of every review from a model fitted without that review's fold.

    Folds follow from a hash of the id. Blank texts get NULL for both.
    """
    rows = df.select(id_col, text_col, rating_col, F.pmod(F.xxhash64(id_col), F.lit(folds)).alias("_fold"))
    parts = []
    for fold in range(folds):
        judge = scorer(fit(rows.filter(F.col("_fold") != fold), text_col, rating_col))
        parts.append(judge(rows.filter(F.col("_fold") == fold), text_col))
    judged = parts[0]
    for part in parts[1:]:
        judged = judged.unionByName(part)
    usable = ~is_blank(text_col)
    return judged.select(
        id_col,
        F.when(usable, F.col("model_label")).alias("label"),
        F.when(usable, F.col("model_score")).alias("score"),
        star_label(rating_col).alias("star"),
    )


def accuracy(judged: DataFrame) -> DataFrame:
    """One row: labelled reviews, held-out accuracy and the share of the commoner star label."""
    known = judged.filter(F.col("label").isNotNull() & F.col("star").isNotNull())
    right = (F.col("label") == "POSITIVE") == (F.col("star") == 1.0)
    positive = F.avg("star")
    return known.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(right.cast("double")).alias("accuracy"),
        F.greatest(positive, F.lit(1.0) - positive).alias("commoner_share"),
    )
