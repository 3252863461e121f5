"""Stage jobs that write their results, replacing the previous run.

Each job writes Parquet below a caller-given folder and returns the written
table read back, so downstream work starts from the materialised stage rather
than re-running its lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import cleaning, metrics
from revlens.operators.lexicon import Lexicon
from revlens.operators.model import Scorer
from revlens.operators.sentiment import LEXICON, add_sentiment
from revlens.operators.themes import Taxonomy, assign_theme
from revlens.sources import payloads
from revlens.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

ANALYSED_COLUMNS = [
    "review_id",
    "review_text",
    "sentiment_label",
    "sentiment_score",
    "identified_theme",
    "bank",
    "rating",
    "date",
    "vader_compound",
]


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current stage below ``path`` and read it back; earlier results stay readable."""
    stage = Snapshots(df.sparkSession, path)
    stage.publish(rows=df)
    return stage.read("rows")


def report(path: str, **tables: DataFrame) -> None:
    """Write summary tables beside the stage below ``path`` and log their rows."""
    stage = Snapshots(next(iter(tables.values())).sparkSession, path)
    stage.publish(**tables)
    for name in tables:
        for row in stage.read(name).toLocalIterator():
            log.info("%s: %s", name, row.asDict())


def run_ingest(spark: SparkSession, store_payloads: DataFrame, apps: DataFrame, out: str, target: int | None = payloads.INGEST_TARGET) -> DataFrame:
    """Write the raw stage from landed payloads and report rows collected per bank."""
    raw = write_stage(payloads.ingest_store_feeds(store_payloads, apps, target), out)
    report(out, collected=metrics.review_counts(raw))
    return raw


def run_cleaning(raw: DataFrame, out: str) -> DataFrame:
    """Write every raw row with the step that drops it; return the clean stage among them.

    The counters and the rejects (:func:`cleaning.dropped_reviews`) come from the same written rows.
    """
    tagged = write_stage(cleaning.tag_cleaning(raw), out)
    report(out, counters=cleaning.count_reasons(tagged))
    return cleaning.kept_reviews(tagged)


def analyse(
    clean: DataFrame,
    taxonomy: Taxonomy,
    lexicon: Lexicon,
    backend: str = LEXICON,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Number clean reviews, add sentiment and a theme, and project the analysed stage."""
    numbered = cleaning.assign_review_ids(clean)
    scored = add_sentiment(numbered, lexicon, "review", "rating", backend, scorer)
    themed = assign_theme(scored, taxonomy, "review", "identified_theme")
    return themed.select(*[F.col("review").alias("review_text") if c == "review_text" else F.col(c) for c in ANALYSED_COLUMNS])


def run_analysis(
    clean: DataFrame,
    taxonomy: Taxonomy,
    lexicon: Lexicon,
    out: str,
    backend: str = LEXICON,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Write the analysed stage and report sentiment per bank and per rating."""
    analysed = write_stage(analyse(clean, taxonomy, lexicon, backend, scorer), out)
    report(
        out,
        sentiment_by_bank=metrics.sentiment_by_bank(analysed),
        sentiment_by_rating=metrics.sentiment_by_rating(analysed).orderBy("bank", "rating"),
    )
    return analysed
