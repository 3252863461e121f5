"""Plan checks: Python runs only in the model backend, and scans are pruned and filtered."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from revlens import jobs
from revlens.sources import payloads
from revlens.sources.tables import Tables


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


NATIVE_JOBS = [
    "clean_reviews",
    "cleaning_stats",
    "lexicon_sentiment",
    "add_sentiment",
    "assign_theme",
    "tfidf_weights",
    "keywords_by_bank",
    "drivers_and_pains",
    "bank_insights",
    "cross_bank_summary",
    "rating_distribution",
    "ingest_store_feeds",
    "union_feeds",
    "constraint_violations",
]


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_scans_are_pruned_and_filtered(spark, data_root):
    plan = physical_plan(jobs.sentiment_by_rating(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(bank), IsNotNull(rating)]" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("review_text" not in line for line in read_schemas)


def test_quota_and_release_jobs_leave_texts_alone(spark, data_root):
    for job in (jobs.ingest_quota, jobs.version_regressions):
        plan = physical_plan(job(spark, os.path.join(data_root, "sf0.001")))
        read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
        assert read_schemas and all("content" not in line for line in read_schemas)


def test_insights_read_texts_only_for_their_keywords(spark, data_root):
    plan = physical_plan(jobs.bank_insights(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("Location") and "scored_reviews" in line]
    reads = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("review_text" not in line for line in reads)


def test_roadmap_normalises_each_text_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    once = physical_plan(jobs.normalize_text(spark, data_dir)).count("regexp_replace")
    assert once and physical_plan(jobs.roadmap_priorities(spark, data_dir)).count("regexp_replace") == once


def test_full_ingest_moves_payloads_once(spark, data_root):
    plan = physical_plan(payloads.first_entries(Tables(spark, os.path.join(data_root, "sf0.001")).store_payloads))
    assert sum("Exchange hashpartitioning" in line or line.startswith("Arguments: hashpartitioning") for line in plan.splitlines()) == 1
    assert sum(line.startswith("Location") for line in plan.splitlines()) == 1
