"""Jobs that train, chain or bundle other jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import star_classifier
from revlens.session import job_dir
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_star_classifier_beats_the_commoner_label(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    judged = jobs.train_sentiment_model(spark, data_dir)
    reviews = spark.read.parquet(os.path.join(data_dir, "scored_reviews.parquet"))
    assert judged.count() == judged.select("review_id").distinct().count() == reviews.count()
    stars = reviews.select("review_id", star_classifier.star_label("rating").alias("star"))
    found = star_classifier.accuracy(judged.join(stars, "review_id")).head()
    assert found.accuracy >= found.commoner_share + 0.05
    saved = star_classifier.scorer(star_classifier.load(job_dir(spark, "models", "stars")))
    assert jobs.model_sentiment(spark, data_dir, saved).count() == reviews.count()


def test_star_classifier_odd_rows(spark):
    # Made-up reviews: no text, blank text, no letters, a clashing column name.
    rows = [(i, "good app" if i % 2 else "bad app", 5 if i % 2 else 1) for i in range(40)]
    rows += [(100, None, 5), (101, " \n", 1), (102, "!!", None), (103, "good app", 3)]
    df = spark.createDataFrame(rows, "id bigint, t string, rating int").withColumn("score", F.lit("other"))
    judged = {r.id: r for r in star_classifier.held_out_sentiment(df, "id", "t", "rating").collect()}
    assert len(judged) == 44
    assert judged[100].label is None and judged[101].score is None and judged[102].label is not None
    assert judged[1].label == judged[103].label == "POSITIVE" and judged[2].label == "NEGATIVE"
    assert all(0.5 <= r.score <= 1 for r in judged.values() if r.score is not None)
    with pytest.raises(ValueError, match="stars"):
        star_classifier.fit(df.limit(0), "t", "rating")


def test_earlier_stage_results_stay_readable(spark, data_root, small):
    first = jobs.clean_reviews(spark, small)
    before = first.count()
    other = jobs.clean_reviews(spark, os.path.join(data_root, "odd"))
    assert other.count() > 0 and first.count() == before


def test_report_holds_the_numbers_of_the_named_jobs(spark, small):
    report = jobs.insights_report(spark, small)
    assert report.count() == report.select("chart", "bank", "item").distinct().count()

    def chart(name):
        return report.filter(F.col("chart") == name).select("bank", "item", "value")

    mix = jobs.sentiment_mix(spark, small).select("bank", "sentiment_label", "pct")
    assert_same_rows(chart("sentiment"), mix.collect(), label="sentiment")
    themes = jobs.top_themes(spark, small).select("bank", "theme", F.col("count").cast("double"))
    assert_same_rows(chart("themes"), themes.collect(), label="themes")
    terms = jobs.keywords_by_bank(spark, small).filter("rank <= 12").select("bank", "term", "score")
    assert_same_rows(chart("keywords"), terms.collect(), label="keywords")
    medians = jobs.rating_distribution(spark, small).select("bank", F.lit("median"), "median")
    assert_same_rows(chart("rating").filter("item = 'median'"), medians.collect(), label="rating")


def test_full_refresh_loads_every_clean_payload(spark, small):
    total = jobs.full_refresh(spark, small).filter("metric = 'total_reviews'").head().value
    raw = jobs.payloads.ingest_store_feeds(jobs.Tables(spark, small).store_payloads, jobs.Tables(spark, small).bank_apps, None)
    assert total == jobs.cleaning.clean_reviews(raw).count()
