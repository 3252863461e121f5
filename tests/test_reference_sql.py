"""Each job against its DuckDB reference SQL, on the smallest scale and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from revlens import jobs
from revlens.functions import labels, text
from revlens.operators import (
    cleaning, complaints, insights, landing, metrics, phrases, releases, reliability, requests, themes, warehouse,
)
from revlens.sources import payloads, stage_csv
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "reviews_per_bank": (jobs.reviews_per_bank, warehouse.REVIEWS_PER_BANK_SQL),
    "avg_rating_per_bank": (jobs.avg_rating_per_bank, warehouse.AVG_RATING_PER_BANK_SQL),
    "constraint_violations": (jobs.constraint_violations, warehouse.CONSTRAINT_VIOLATIONS_SQL),
    "null_audit": (jobs.null_audit, warehouse.NULL_AUDIT_SQL),
    "volume_check": (jobs.volume_check, warehouse.VOLUME_CHECK_SQL),
    "verify_warehouse": (jobs.verify_warehouse, warehouse.VERIFY_WAREHOUSE_SQL),
    "cascade_delete": (jobs.cascade_delete, warehouse.CASCADE_DELETE_SQL),
    "bank_dimension": (jobs.bank_dimension, warehouse.BANK_DIMENSION_SQL),
    "upsert_dimension": (jobs.upsert_dimension, warehouse.UPSERT_DIMENSION_SQL),
    "resolve_bank_id": (jobs.resolve_bank_id, warehouse.RESOLVE_BANK_ID_SQL),
    "unknown_banks": (jobs.unknown_banks, warehouse.UNKNOWN_BANKS_SQL),
    "conform_for_load": (jobs.conform_for_load, warehouse.CONFORM_FOR_LOAD_SQL),
    "load_warehouse": (jobs.load_warehouse, warehouse.CONFORM_FOR_LOAD_SQL),
    "load_clean_reviews": (jobs.load_clean_reviews, warehouse.LOAD_CLEAN_REVIEWS_SQL),
    "replace_reviews": (jobs.replace_reviews, warehouse.REPLACE_REVIEWS_SQL),
    "warehouse_tables": (jobs.warehouse_tables, warehouse.WAREHOUSE_TABLES_SQL),
    "review_counts": (jobs.review_counts, metrics.REVIEW_COUNTS_SQL),
    "sentiment_by_bank": (jobs.sentiment_by_bank, metrics.SENTIMENT_BY_BANK_SQL),
    "sentiment_by_rating": (jobs.sentiment_by_rating, metrics.SENTIMENT_BY_RATING_SQL),
    "cross_bank_summary": (jobs.cross_bank_summary, metrics.CROSS_BANK_SUMMARY_SQL),
    "rating_distribution": (jobs.rating_distribution, metrics.RATING_DISTRIBUTION_SQL),
    "monthly_negative_share": (jobs.monthly_negative_share, metrics.MONTHLY_NEGATIVE_SHARE_SQL),
    "monthly_bank_kpis": (jobs.monthly_bank_kpis, metrics.MONTHLY_BANK_KPIS_SQL),
    "sentiment_mix": (jobs.sentiment_mix, metrics.SENTIMENT_MIX_SQL),
    "top_themes": (jobs.top_themes, metrics.TOP_THEMES_SQL),
    "theme_sentiment_crosstab": (jobs.theme_sentiment_crosstab, metrics.THEME_SENTIMENT_CROSSTAB_SQL),
    "keyword_mentions": (jobs.keyword_mentions, metrics.KEYWORD_MENTIONS_SQL),
    "rating_sentiment": (jobs.rating_sentiment, labels.RATING_SENTIMENT_SQL),
    "compound_sentiment": (jobs.compound_sentiment, labels.COMPOUND_SENTIMENT_SQL),
    "classifier_sentiment": (jobs.classifier_sentiment, labels.CLASSIFIER_SENTIMENT_SQL),
    "normalize_text": (jobs.normalize_text, text.NORMALIZE_TEXT_SQL),
    "assign_theme": (jobs.assign_theme, themes.ASSIGN_THEME_SQL),
    "clean_reviews": (jobs.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    "cleaning_rejects": (jobs.cleaning_rejects, cleaning.CLEANING_REJECTS_SQL),
    "cleaning_stats": (jobs.cleaning_stats, cleaning.CLEANING_STATS_SQL),
    "assign_review_ids": (jobs.assign_review_ids, cleaning.ASSIGN_REVIEW_IDS_SQL),
    "drop_missing": (jobs.drop_missing, cleaning.DROP_MISSING_SQL),
    "validate_rating": (jobs.validate_rating, cleaning.VALIDATE_RATING_SQL),
    "dedup_by_id": (jobs.dedup_by_id, cleaning.DEDUP_BY_ID_SQL),
    "dedup_by_text": (jobs.dedup_by_text, cleaning.DEDUP_BY_TEXT_SQL),
    "normalize_dates": (jobs.normalize_dates, cleaning.NORMALIZE_DATES_SQL),
    "default_source": (jobs.default_source, cleaning.DEFAULT_SOURCE_SQL),
    "segment_theme_shares": (jobs.segment_theme_shares, insights.SEGMENT_THEME_SHARES_SQL),
    "unhappy_theme_shares": (jobs.unhappy_theme_shares, insights.UNHAPPY_THEME_SHARES_SQL),
    "ingest_payloads": (jobs.ingest_payloads, payloads.INGEST_PAYLOADS_SQL),
    "ingest_quota": (jobs.ingest_quota, payloads.INGEST_QUOTA_SQL),
    "ingest_store_feeds": (jobs.ingest_store_feeds, payloads.INGEST_STORE_FEEDS_SQL),
    "union_feeds": (jobs.union_feeds, payloads.UNION_FEEDS_SQL),
    "feed_overlap": (jobs.feed_overlap, payloads.FEED_OVERLAP_SQL),
    "version_regressions": (jobs.version_regressions, releases.VERSION_REGRESSIONS_SQL),
    "late_landing_share": (jobs.late_landing_share, landing.LATE_LANDING_SHARE_SQL),
    "complaint_surges": (jobs.complaint_surges, complaints.COMPLAINT_SURGES_SQL),
    "complaint_recovery": (jobs.complaint_recovery, complaints.COMPLAINT_RECOVERY_SQL),
    "theme_phrases": (jobs.theme_phrases, phrases.THEME_PHRASES_SQL),
    "model_agreement": (jobs.model_agreement, reliability.MODEL_AGREEMENT_SQL),
    "language_reliability": (jobs.language_reliability, reliability.LANGUAGE_RELIABILITY_SQL),
    "requests_and_complaints": (jobs.requests_and_complaints, requests.REQUESTS_AND_COMPLAINTS_SQL),
    "csv_round_trip": (jobs.csv_round_trip, stage_csv.CSV_ROUND_TRIP_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} folder")
    job, sql = CASES[name]
    result = job(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, sql)
    assert cols == result.columns, f"{name}: columns {result.columns} vs {cols}"
    assert_same_rows(result, rows, label=name)
