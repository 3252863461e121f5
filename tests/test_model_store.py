"""Stored sentiment models: trained once, found again, named by path."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import star_classifier
from revlens.operators.model_store import ModelStore
from revlens.session import fresh_dir


@pytest.fixture
def no_training(monkeypatch):
    def refuse(*_):
        raise AssertionError("a model was trained")

    return lambda: monkeypatch.setattr(star_classifier, "fit", refuse)


def test_new_reviews_are_scored_by_a_stored_model(spark, data_root, no_training):
    data_dir = os.path.join(data_root, "sf0.01")
    first = jobs.score_new_reviews(spark, data_dir).collect()
    no_training()
    again = jobs.score_new_reviews(spark, data_dir)
    assert sorted(first) == sorted(again.collect())
    reviews = {r.review_id: r for r in spark.read.parquet(f"{data_dir}/scored_reviews.parquet").collect()}
    assert {r.review_id for r in first} == {i for i, r in reviews.items() if r.date and r.date >= dt.date(2024, 1, 1)}
    assert len({r.model_version for r in first}) == 1 and first[0].model_version
    by_text, right, stars = {}, [], []
    for r in first:
        text, rating = reviews[r.review_id].review_text, reviews[r.review_id].rating
        if not (text or "").strip():
            assert r.label is r.score is r.sentiment is None
            continue
        assert r.label in ("POSITIVE", "NEGATIVE") and 0.5 <= r.score <= 1
        assert by_text.setdefault(text, (r.label, r.score)) == (r.label, r.score)
        if rating in (1, 2, 4, 5):
            stars.append(rating > 3)
            right.append((r.label == "POSITIVE") == (rating > 3))
    positive = sum(stars) / len(stars)
    assert sum(right) / len(right) >= max(positive, 1 - positive) + 0.05


def test_a_second_analysis_trains_nothing(spark, data_root, no_training):
    data_dir = os.path.join(data_root, "sf0.001")
    first = sorted(jobs.analyze_reviews(spark, data_dir).select("review_id", "sentiment_label", "sentiment_score").collect())
    no_training()
    assert sorted(jobs.analyze_reviews(spark, data_dir).select("review_id", "sentiment_label", "sentiment_score").collect()) == first


def test_models_by_version_and_path(spark, data_root):
    # Made-up reviews.
    rows = [("good app" if i % 2 else "bad app", 5 if i % 2 else 1) for i in range(30)] + [(None, 5), ("no lesson", 3)]
    reviews = spark.createDataFrame(rows, "t string, r int")
    store = ModelStore(spark, fresh_dir(spark, "tests", "models"))
    one, same = store.trained_on(reviews, "t", "r"), store.trained_on(reviews.repartition(5), "t", "r")
    other = store.trained_on(reviews.where("t != 'bad app' OR r != 1").union(reviews.limit(3)), "t", "r")
    assert one == same and one.version != other.version
    lessons = spark.read.parquet(one.path.removesuffix("model") + "lessons")
    assert lessons.count() == 30
    scored = jobs.score_new_reviews(spark, os.path.join(data_root, "sf0.001"), one.path)
    assert {r.model_version for r in scored.select("model_version").distinct().collect()} == {one.path}
    assert scored.where(F.col("label").isNotNull()).count() > 0
