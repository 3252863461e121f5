"""Satisfaction drivers, pain points, insight records and recommendations.

Segments per bank: *driver* rows have a positive label or a rating of 4 and
up; *pain* rows a negative label or a rating of 2 and down. A row can be in
both. Theme evidence ranks a segment's stored themes by count (ties: the
earliest review carrying the theme) with shares over the segment's themed
rows. Keywords come from TF-IDF fitted per bank on the positive and on the
negative label segments.

All banks run in one plan: review rows are exploded into their segments and
aggregated by ``(bank, kind, theme)``; ranking and assembly then work on the
small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import NEGATIVE, POSITIVE, label_is
from revlens.functions.text import is_blank, sql_is_blank
from revlens.operators import tfidf
from revlens.operators.cleaning import CLEAN_REVIEWS_SQL
from revlens.operators.themes import theme_sql
from revlens.sources.tables import written

DRIVER = "driver"
PAIN = "pain"
DRIVER_SUFFIX = " (visible in satisfied / high-rating segment)"
PAIN_SUFFIX = " (concentrated in negative / low-rating segment)"
RECOMMENDATION = (
    "Address %s: it accounts for ~%d%% of low-rating / negative reviews for this bank (n=%d). "
    "Prioritize UX and telemetry around: %s."
)
FALLBACK_HINT = "review language"
GENERIC_RECOMMENDATION = (
    "Instrument key flows (login, transfer, OTP) with funnel analytics and staged rollouts so regressions "
    "are caught before they dominate store reviews."
)
SEGMENT_KEYWORDS = 10
EVIDENCE_KEYWORDS = 6
HINT_KEYWORDS = 4
TOP_EVIDENCE = 2


def segment_kinds() -> Column:
    """Array of the segments a review belongs to."""
    driver = label_is("sentiment_label", POSITIVE) | F.coalesce(F.col("rating") >= 4, F.lit(False))
    pain = label_is("sentiment_label", NEGATIVE) | F.coalesce(F.col("rating") <= 2, F.lit(False))
    return F.filter(
        F.array(F.when(driver, F.lit(DRIVER)), F.when(pain, F.lit(PAIN))), lambda k: k.isNotNull()
    )


def theme_shares(df: DataFrame, top_n: int, kinds: Sequence[str] = (DRIVER, PAIN)) -> DataFrame:
    """Top themes per (bank, kind): ``bank, kind, rank, theme, count, share_of_segment``."""
    themed = df.filter(~is_blank("identified_theme")).select(
        "bank", "review_id", "identified_theme", F.explode(segment_kinds()).alias("kind")
    )
    themed = themed.filter(F.col("kind").isin(*kinds))
    counts = themed.groupBy("bank", "kind", F.col("identified_theme").alias("theme")).agg(
        F.count(F.lit(1)).alias("count"), F.min("review_id").alias("_first")
    )
    seg_total = F.sum("count").over(Window.partitionBy("bank", "kind"))
    order = Window.partitionBy("bank", "kind").orderBy(F.col("count").desc(), F.col("_first").asc())
    ranked = counts.withColumn("share_of_segment", F.col("count") / seg_total).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.filter(F.col("rank") <= top_n).select(
        "bank", "kind", F.col("rank").cast("int"), "theme", "count", "share_of_segment"
    )


def segment_keywords(df: DataFrame, stop_words: Sequence[str], k: int = SEGMENT_KEYWORDS) -> DataFrame:
    """Top ``k`` TF-IDF terms of each bank's positive and negative label segments."""
    seg = F.lower(F.col("sentiment_label"))
    labelled = df.filter(seg.isin(POSITIVE, NEGATIVE)).withColumn("segment", seg)
    return tfidf.group_keywords(labelled, ["bank", "segment"], "review_id", "review_text", stop_words, k)


def _keyword_lists(keywords: DataFrame, limit: int) -> DataFrame:
    """``bank, segment, terms`` with the first ``limit`` terms in rank order."""
    ranked = keywords.filter(F.col("rank") <= limit).groupBy("bank", "segment").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_r")
    )
    return ranked.select("bank", "segment", F.transform("_r", lambda x: x["term"]).alias("terms"))


def drivers_and_pains(df: DataFrame, stop_words: Sequence[str], keywords: DataFrame | None = None) -> DataFrame:
    """Top two drivers and pains per bank with label, evidence and six keywords."""
    if keywords is None:
        keywords = segment_keywords(df, stop_words)
    evidence = theme_shares(df, TOP_EVIDENCE)
    lists = _keyword_lists(keywords, EVIDENCE_KEYWORDS).select(
        "bank",
        F.when(F.col("segment") == POSITIVE, F.lit(DRIVER)).otherwise(F.lit(PAIN)).alias("kind"),
        "terms",
    )
    joined = evidence.join(lists, ["bank", "kind"], "left")
    suffix = F.when(F.col("kind") == DRIVER, F.lit(DRIVER_SUFFIX)).otherwise(F.lit(PAIN_SUFFIX))
    return joined.select(
        "bank",
        "kind",
        "rank",
        F.concat(F.col("theme"), suffix).alias("label"),
        "theme",
        "count",
        "share_of_segment",
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("top_keywords"),
    )


def _evidence_array(dp: DataFrame, kind: str) -> DataFrame:
    entries = dp.filter(F.col("kind") == kind).groupBy("bank").agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "label", "theme", "count", "share_of_segment", "top_keywords")
            )
        ).alias("_e")
    )
    return entries.select(
        "bank",
        F.transform(
            "_e",
            lambda e: F.struct(
                e["label"].alias("label"),
                e["theme"].alias("theme"),
                e["count"].alias("count"),
                e["share_of_segment"].alias("share_of_segment"),
                e["top_keywords"].alias("top_keywords"),
            ),
        ).alias(f"{kind}s"),
    )


def bank_insights(df: DataFrame, stop_words: Sequence[str], keywords: DataFrame | None = None) -> DataFrame:
    """One insight record per bank. ``keywords`` are those of :func:`segment_keywords`, if they are at hand."""
    if keywords is None:
        keywords = written(segment_keywords(df, stop_words), "segment_keywords")
    dp = drivers_and_pains(df, stop_words, keywords)
    label_counts = df.groupBy("bank", F.col("sentiment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("rating").alias("_stars"), F.count("rating").alias("_rated")
    )
    base = label_counts.groupBy("bank").agg(
        F.sum("count").alias("n"), F.try_divide(F.sum("_stars"), F.sum("_rated")).alias("avg_rating")
    )
    counts = label_counts.groupBy("bank").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("count")).alias("_k"), F.col("label").isNull().alias("_null"), "label", "count"))
        ).alias("_c")
    )
    counts = counts.select(
        "bank",
        F.transform("_c", lambda c: F.struct(c["label"].alias("label"), c["count"].alias("count"))).alias(
            "sentiment_counts"
        ),
    )
    lists = _keyword_lists(keywords, SEGMENT_KEYWORDS)
    pos = lists.filter(F.col("segment") == POSITIVE).select("bank", F.col("terms").alias("keywords_positive"))
    neg = lists.filter(F.col("segment") == NEGATIVE).select("bank", F.col("terms").alias("keywords_negative"))
    evidence_type = "array<struct<label:string,theme:string,count:bigint,share_of_segment:double,top_keywords:array<string>>>"
    out = (
        base.join(counts, "bank", "left")
        .join(_evidence_array(dp, DRIVER), "bank", "left")
        .join(_evidence_array(dp, PAIN), "bank", "left")
        .join(pos, "bank", "left")
        .join(neg, "bank", "left")
    )
    empty_terms = F.array().cast("array<string>")
    return out.select(
        "bank",
        "n",
        "avg_rating",
        "sentiment_counts",
        F.coalesce(F.col("drivers"), F.array().cast(evidence_type)).alias("drivers"),
        F.coalesce(F.col("pains"), F.array().cast(evidence_type)).alias("pains"),
        F.coalesce(F.col("keywords_positive"), empty_terms).alias("keywords_positive"),
        F.coalesce(F.col("keywords_negative"), empty_terms).alias("keywords_negative"),
    )


def recommendations(df: DataFrame, stop_words: Sequence[str], keywords: DataFrame | None = None) -> DataFrame:
    """One sentence per pain point, plus a generic one when a bank has fewer than two pains.

    ``keywords`` are those of :func:`segment_keywords`, if they are at hand.
    """
    if keywords is None:
        keywords = written(segment_keywords(df, stop_words), "segment_keywords")
    pains = drivers_and_pains(df, stop_words, keywords).filter(F.col("kind") == PAIN)
    hint = F.when(F.size("top_keywords") > 0, F.array_join(F.slice("top_keywords", 1, HINT_KEYWORDS), ", ")).otherwise(
        F.lit(FALLBACK_HINT)
    )
    percent = F.bround(F.col("share_of_segment") * F.lit(100.0), 0).cast("int")
    sentences = pains.select(
        "bank",
        F.col("rank").alias("seq"),
        F.format_string(RECOMMENDATION, F.col("theme"), percent, F.col("count"), hint).alias("text"),
    )
    banks = df.select("bank").distinct()
    pain_counts = pains.groupBy("bank").agg(F.count(F.lit(1)).alias("_p"))
    fallback = (
        banks.join(pain_counts, "bank", "left")
        .select("bank", F.coalesce(F.col("_p"), F.lit(0)).alias("_p"))
        .filter(F.col("_p") < TOP_EVIDENCE)
        .select("bank", (F.col("_p") + 1).cast("int").alias("seq"), F.lit(GENERIC_RECOMMENDATION).alias("text"))
    )
    return sentences.unionByName(fallback)


def unhappy_theme_shares(clean_with_theme: DataFrame, top_n: int = 3) -> DataFrame:
    """What one- and two-star reviewers complain about most, per bank, by theme.

    Input: clean reviews with a ``theme`` column. Shares are over the bank's
    one- and two-star rows; ties go to the earliest ``ingest_seq``.
    """
    unhappy = clean_with_theme.filter(F.col("rating") <= 2)
    counts = unhappy.groupBy("bank", "theme").agg(
        F.count(F.lit(1)).alias("count"), F.min("ingest_seq").alias("_first")
    )
    total = F.sum("count").over(Window.partitionBy("bank"))
    order = Window.partitionBy("bank").orderBy(F.col("count").desc(), F.col("_first").asc())
    ranked = counts.withColumn("share", F.col("count") / total).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top_n).select(
        "bank", F.col("rank").cast("int"), "theme", "count", "share"
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

SEGMENT_THEME_SHARES_SQL = f"""
WITH seg AS (
  SELECT bank, review_id, identified_theme AS theme FROM scored_reviews
  WHERE (lower(sentiment_label) = 'negative' OR rating <= 2) AND NOT {sql_is_blank('identified_theme')}),
c AS (SELECT bank, theme, CAST(COUNT(*) AS BIGINT) AS count, MIN(review_id) AS first_id FROM seg GROUP BY 1, 2),
s AS (SELECT *, count / SUM(count) OVER (PARTITION BY bank) AS share_of_segment,
             row_number() OVER (PARTITION BY bank ORDER BY count DESC, first_id) AS r FROM c)
SELECT bank, CAST(r AS INTEGER) AS rank, theme, count, share_of_segment FROM s WHERE r <= 3
"""

UNHAPPY_THEME_SHARES_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}),
themed AS (SELECT c.*, t.theme FROM clean c JOIN ({theme_sql('clean', 'ingest_seq', 'review')}) t ON t.id = c.ingest_seq),
u AS (SELECT bank, theme, CAST(COUNT(*) AS BIGINT) AS count, MIN(ingest_seq) AS first_seq
      FROM themed WHERE rating <= 2 GROUP BY 1, 2),
s AS (SELECT *, count / SUM(count) OVER (PARTITION BY bank) AS share,
             row_number() OVER (PARTITION BY bank ORDER BY count DESC, first_seq) AS r FROM u)
SELECT bank, CAST(r AS INTEGER) AS rank, theme, count, share FROM s WHERE r <= 3
"""
