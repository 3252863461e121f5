"""Trained sentiment models, kept by version together with the reviews that they learned from.

A version is named after its training reviews. Asking for a model that learned from
the same reviews therefore finds the stored one and trains nothing; other reviews
give a new version, and older ones stay usable.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import is_blank
from revlens.operators import star_classifier
from revlens.operators.model import Scorer, batched, onnx_classifier
from revlens.sources.snapshots import Snapshots


class StoredModel(NamedTuple):
    version: str
    path: str


def load_scorer(path: str) -> Scorer:
    """A scorer from a model's path: an ONNX file with ``tokenizer.json`` beside it, or a saved star classifier.

    Executors open ONNX files themselves, so the path must exist on all of them.
    """
    if path.endswith(".onnx"):
        return batched(onnx_classifier(path, f"{path.rpartition('/')[0] or '.'}/tokenizer.json"))
    return star_classifier.scorer(star_classifier.load(path))


class ModelStore:
    """Star classifiers below ``root``, one folder each with ``model`` and ``lessons``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Snapshots(spark, root)

    def trained_on(self, reviews: DataFrame, text_col: str, rating_col: str) -> StoredModel:
        """The model that learned from these reviews' stars, trained now if there is none."""
        lessons = reviews.select(F.col(text_col).alias("text"), F.col(rating_col).alias("rating"))
        lessons = lessons.where(star_classifier.star_label("rating").isNotNull() & ~is_blank("text"))
        known = lessons.agg(F.count(F.lit(1)), F.sum(F.xxhash64("text", "rating").cast("decimal(20,0)"))).first()
        version = f"stars-{known[0]}-{int(known[1] or 0) % (1 << 64):016x}"
        _, stored = self.versions.current()
        if version not in stored:
            folder = f"{self.versions.root}/{version}-{uuid.uuid4().hex}"
            lessons.write.parquet(f"{folder}/lessons")
            lessons = self.spark.read.schema(lessons.schema).parquet(f"{folder}/lessons")
            star_classifier.fit(lessons, "text", "rating").save(f"{folder}/model")
            self.versions.point(**{version: folder})
            stored = {version: folder}
        return StoredModel(version, f"{stored[version]}/model")


def score_reviews(reviews: DataFrame, scorer: Scorer, model_version: str, text_col: str = "review_text") -> DataFrame:
    """Add ``label``, ``score`` and ``model_version``; blank texts get NULL for the first two."""
    scored = scorer(reviews, text_col)
    has_text = ~is_blank(text_col)
    return scored.select(
        *reviews.columns,
        F.when(has_text, F.col("model_label")).alias("label"),
        F.when(has_text, F.col("model_score")).alias("score"),
        F.lit(model_version).alias("model_version"),
    )
