"""Per-bank comparisons, distributions, trends and sentiment summaries.

Every operator is a grouped aggregate over review rows (partial aggregation
on the map side, so a hot bank costs no more than any other); windows and
joins only ever run on the small aggregated tables, never on review rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, label_is
from revlens.functions.text import is_blank

PERFORMANCE_WORDS = ("slow", "loading", "transfer")


def _pct(num: Column, den: Column, scale: float = 100.0) -> Column:
    return F.try_divide(num * F.lit(scale), den)


# Doubles are summed as decimals of this type: exact addition makes sums and
# means independent of partitioning and row order.
EXACT_SUM_TYPE = "decimal(38,15)"


def exact_sum(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT_SUM_TYPE))


def exact_mean(c) -> Column:
    """Mean of a double column, independent of summation order (NULL when no values)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast(EXACT_SUM_TYPE)).cast("double")


def review_counts(df: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Rows per bank label (``scope='bank'``) plus one ``scope='total'`` row."""
    per_bank = df.groupBy(bank_col).agg(F.count(F.lit(1)).alias("n"))
    banks = per_bank.select(F.lit("bank").alias("scope"), F.col(bank_col).alias("bank"), "n")
    total = per_bank.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
        F.lit("total").alias("scope"), F.lit(None).cast("string").alias("bank"), "n"
    )
    return banks.unionByName(total)


def sentiment_by_bank(df: DataFrame) -> DataFrame:
    """Scored count, mean confidence, mean numeric sentiment and label percentages per bank.

    Labels match exactly; percentages are over all rows of the bank.
    """
    label = F.col("sentiment_label")
    numeric = (
        F.when(label == POSITIVE, F.lit(1.0)).when(label == NEUTRAL, F.lit(0.0)).when(label == NEGATIVE, F.lit(-1.0))
    )
    return (
        df.filter(F.col("bank").isNotNull())
        .groupBy("bank")
        .agg(
            F.count("sentiment_score").alias("review_count"),
            exact_mean("sentiment_score").alias("mean_confidence"),
            F.avg(numeric).alias("mean_sentiment_numeric"),
            _pct(F.count_if(label == POSITIVE), F.count(F.lit(1))).alias("pct_positive"),
            _pct(F.count_if(label == NEGATIVE), F.count(F.lit(1))).alias("pct_negative"),
        )
    )


def sentiment_summary_parts(df: DataFrame) -> DataFrame:
    """Additive per-bank sums behind :func:`sentiment_by_bank`, for incremental upkeep."""
    label = F.col("sentiment_label")
    numeric = (
        F.when(label == POSITIVE, F.lit(1.0)).when(label == NEUTRAL, F.lit(0.0)).when(label == NEGATIVE, F.lit(-1.0))
    )
    return df.groupBy("bank").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("sentiment_score").alias("scored"),
        exact_sum("sentiment_score").alias("score_sum"),
        F.count(numeric).alias("labelled"),
        F.sum(numeric).alias("numeric_sum"),
        F.count_if(label == POSITIVE).alias("positives"),
        F.count_if(label == NEGATIVE).alias("negatives"),
    )


def sentiment_summary_from_parts(parts: DataFrame) -> DataFrame:
    """Finish :func:`sentiment_summary_parts` sums into the per-bank summary."""
    return parts.select(
        "bank",
        F.col("scored").cast("bigint").alias("review_count"),
        F.try_divide(F.col("score_sum"), F.col("scored")).cast("double").alias("mean_confidence"),
        F.try_divide(F.col("numeric_sum"), F.col("labelled")).alias("mean_sentiment_numeric"),
        _pct(F.col("positives"), F.col("rows")).alias("pct_positive"),
        _pct(F.col("negatives"), F.col("rows")).alias("pct_negative"),
    )


def sentiment_by_rating(df: DataFrame) -> DataFrame:
    """Per bank and rating: scored count, mean confidence, percentage labelled positive."""
    return (
        df.filter(F.col("bank").isNotNull() & F.col("rating").isNotNull())
        .groupBy("bank", "rating")
        .agg(
            F.count("sentiment_score").alias("count"),
            exact_mean("sentiment_score").alias("mean_confidence"),
            _pct(F.count_if(F.col("sentiment_label") == POSITIVE), F.count(F.lit(1))).alias("pct_positive_label"),
        )
    )


def _first_seen_mode(df: DataFrame, key_cols: list[str], value_col: str, order_col: str) -> DataFrame:
    """Most frequent ``value_col`` per key; ties by the smallest ``order_col`` carrying it."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*key_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")
    )
    return counts.groupBy(*key_cols).agg(
        F.max_by(value_col, F.struct(F.col("_n"), -F.col("_first"))).alias(value_col)
    )


def cross_bank_summary(df: DataFrame) -> DataFrame:
    """One comparison row per bank: size, mean rating, label shares (0..1) and top stored theme."""
    label = F.col("sentiment_label")
    labelled = F.count(label)
    base = df.groupBy("bank").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.try_divide(F.count_if(label == POSITIVE), labelled), F.lit(0.0)).alias("pct_positive"),
        F.coalesce(F.try_divide(F.count_if(label == NEUTRAL), labelled), F.lit(0.0)).alias("pct_neutral"),
        F.coalesce(F.try_divide(F.count_if(label == NEGATIVE), labelled), F.lit(0.0)).alias("pct_negative"),
    )
    top = _first_seen_mode(df, ["bank"], "identified_theme", "review_id").withColumnRenamed(
        "identified_theme", "top_theme"
    )
    return base.join(top, "bank", "left").select(
        "bank", "n", "avg_rating", "pct_positive", "pct_neutral", "pct_negative", "top_theme"
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Box-plot numbers of ratings per bank: interpolated quartiles, whiskers, outliers.

    Ratings are first counted per (bank, rating); quartiles use Spark's exact
    ``percentile`` weighted by those counts, so each bank costs only its
    distinct ratings after the first aggregate.
    """
    freq = df.filter(F.col("rating").isNotNull()).groupBy("bank", "rating").agg(F.count(F.lit(1)).alias("_c"))
    quart = freq.groupBy("bank").agg(
        F.sum("_c").alias("n"),
        F.percentile(F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"),
    )
    quart = quart.select(
        "bank", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    joined = freq.join(quart, "bank")
    whiskers = joined.groupBy("bank", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("rating") >= lo_fence, F.col("rating"))).alias("whisker_low"),
        F.max(F.when(F.col("rating") <= hi_fence, F.col("rating"))).alias("whisker_high"),
    )
    outliers = joined.join(whiskers.select("bank", "whisker_low", "whisker_high"), "bank").groupBy("bank").agg(
        F.coalesce(
            F.sum(
                F.when(
                    (F.col("rating") < F.col("whisker_low")) | (F.col("rating") > F.col("whisker_high")), F.col("_c")
                )
            ),
            F.lit(0),
        )
        .cast("bigint")
        .alias("outliers")
    )
    return whiskers.join(outliers, "bank").select(
        "bank",
        F.col("n").cast("bigint"),
        F.col("q1").cast("double"),
        F.col("median").cast("double"),
        F.col("q3").cast("double"),
        F.col("whisker_low").cast("int"),
        F.col("whisker_high").cast("int"),
        "outliers",
    )


def monthly_negative_share(df: DataFrame) -> DataFrame:
    """Share of negative reviews per bank and month; empty when the data spans under two months."""
    monthly = (
        df.filter(F.col("date").isNotNull())
        .groupBy("bank", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(label_is("sentiment_label", NEGATIVE)).alias("negatives"))
    )
    span = F.size(F.collect_set("month").over(Window.partitionBy()))
    guarded = monthly.withColumn("_months", span).filter(F.col("_months") >= 2)
    return guarded.select(
        "bank", "month", "reviews", "negatives", (F.col("negatives") / F.col("reviews")).alias("neg_share")
    )


def monthly_bank_kpis(df: DataFrame) -> DataFrame:
    """Monthly scorecard per bank: volume, mean rating, positive and negative shares."""
    return (
        df.filter(F.col("date").isNotNull())
        .groupBy("bank", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            (F.count_if(label_is("sentiment_label", POSITIVE)) / F.count(F.lit(1))).alias("pos_share"),
            (F.count_if(label_is("sentiment_label", NEGATIVE)) / F.count(F.lit(1))).alias("neg_share"),
        )
    )


def sentiment_mix(df: DataFrame) -> DataFrame:
    """Bank by label cross-tab as row percentages (labels exactly as stored).

    Counts are aggregated per (bank, label) first; the list of labels present
    anywhere is then spread over that small table with a window, so every
    bank gets a row for every label (0.0 when it has none).
    """
    counts = (
        df.filter(F.col("sentiment_label").isNotNull())
        .groupBy("bank", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    with_labels = counts.withColumn("_labels", F.array_sort(F.collect_set("sentiment_label").over(Window.partitionBy())))
    per_bank = with_labels.groupBy("bank").agg(
        F.first("_labels").alias("_labels"),
        F.map_from_entries(F.collect_list(F.struct("sentiment_label", "_n"))).alias("_counts"),
        F.sum("_n").alias("_total"),
    )
    grid = per_bank.select("bank", F.explode("_labels").alias("sentiment_label"), "_counts", "_total")
    n = F.coalesce(F.try_element_at(F.col("_counts"), F.col("sentiment_label")), F.lit(0))
    return grid.select("bank", "sentiment_label", (n * F.lit(100.0) / F.col("_total")).alias("pct"))


def top_themes(df: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent stored themes per bank; ties by the earliest review carrying them."""
    counts = (
        df.filter(~is_blank("identified_theme"))
        .groupBy("bank", F.col("identified_theme").alias("theme"))
        .agg(F.count(F.lit(1)).alias("count"), F.min("review_id").alias("_first"))
    )
    order = Window.partitionBy("bank").orderBy(F.col("count").desc(), F.col("_first").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("bank", F.col("rank").cast("int"), "theme", "count")


def theme_sentiment_crosstab(df: DataFrame) -> DataFrame:
    """Per bank and stored theme: rows per lower-cased label (NULL kept) and their share."""
    counts = (
        df.filter(~is_blank("identified_theme"))
        .groupBy("bank", F.col("identified_theme").alias("theme"), F.lower("sentiment_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("bank", "theme"))
    return counts.select("bank", "theme", "label", "n", (F.col("n") / total).alias("share"))


def keyword_mentions(df: DataFrame, words: tuple[str, ...] = PERFORMANCE_WORDS) -> DataFrame:
    """Per bank, reviews whose lower-cased text contains any of ``words`` as a substring."""
    text = F.lower(F.col("review_text"))
    mention = F.lit(False)
    for w in words:
        mention = mention | F.coalesce(text.contains(w), F.lit(False))
    return df.groupBy("bank").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(mention).alias("mentions"),
        _pct(F.count_if(mention), F.count(F.lit(1))).alias("pct_mentions"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# Each constant states an operator's expected result over the tables registered
# as views under their names; the tests compare the operators with them.

REVIEW_COUNTS_SQL = """
SELECT 'bank' AS scope, bank, CAST(COUNT(*) AS BIGINT) AS n FROM raw_reviews GROUP BY bank
UNION ALL SELECT 'total', NULL, CAST(COUNT(*) AS BIGINT) FROM raw_reviews
"""

SENTIMENT_BY_BANK_SQL = """
SELECT bank, CAST(COUNT(sentiment_score) AS BIGINT) AS review_count, AVG(sentiment_score) AS mean_confidence,
       AVG(CASE sentiment_label WHEN 'positive' THEN 1.0 WHEN 'neutral' THEN 0.0 WHEN 'negative' THEN -1.0 END)
           AS mean_sentiment_numeric,
       100.0 * COUNT(*) FILTER (WHERE sentiment_label = 'positive') / COUNT(*) AS pct_positive,
       100.0 * COUNT(*) FILTER (WHERE sentiment_label = 'negative') / COUNT(*) AS pct_negative
FROM scored_reviews GROUP BY bank
"""

SENTIMENT_BY_RATING_SQL = """
SELECT bank, rating, CAST(COUNT(sentiment_score) AS BIGINT) AS count, AVG(sentiment_score) AS mean_confidence,
       100.0 * COUNT(*) FILTER (WHERE sentiment_label = 'positive') / COUNT(*) AS pct_positive_label
FROM scored_reviews WHERE rating IS NOT NULL GROUP BY bank, rating
"""

CROSS_BANK_SUMMARY_SQL = """
WITH t AS (SELECT bank, identified_theme AS theme, COUNT(*) AS n, MIN(review_id) AS first_id
           FROM scored_reviews WHERE identified_theme IS NOT NULL GROUP BY bank, identified_theme),
     top AS (SELECT bank, theme FROM (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY n DESC, first_id) AS r FROM t)
             WHERE r = 1)
SELECT s.bank, CAST(COUNT(*) AS BIGINT) AS n, AVG(rating) AS avg_rating,
       COALESCE(COUNT(*) FILTER (WHERE sentiment_label = 'positive') / NULLIF(COUNT(sentiment_label), 0), 0.0) AS pct_positive,
       COALESCE(COUNT(*) FILTER (WHERE sentiment_label = 'neutral') / NULLIF(COUNT(sentiment_label), 0), 0.0) AS pct_neutral,
       COALESCE(COUNT(*) FILTER (WHERE sentiment_label = 'negative') / NULLIF(COUNT(sentiment_label), 0), 0.0) AS pct_negative,
       ANY_VALUE(top.theme) AS top_theme
FROM scored_reviews s LEFT JOIN top ON top.bank = s.bank GROUP BY s.bank
"""

RATING_DISTRIBUTION_SQL = """
WITH q AS (SELECT bank, CAST(COUNT(rating) AS BIGINT) AS n,
                  quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
                  quantile_cont(rating, 0.75) AS q3
           FROM scored_reviews WHERE rating IS NOT NULL GROUP BY bank),
     w AS (SELECT q.*, (SELECT MIN(rating) FROM scored_reviews s WHERE s.bank = q.bank
                        AND s.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
                       (SELECT MAX(rating) FROM scored_reviews s WHERE s.bank = q.bank
                        AND s.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
           FROM q)
SELECT w.bank, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       CAST((SELECT COUNT(*) FROM scored_reviews s WHERE s.bank = w.bank AND s.rating IS NOT NULL
             AND (s.rating < w.whisker_low OR s.rating > w.whisker_high)) AS BIGINT) AS outliers
FROM w
"""

MONTHLY_NEGATIVE_SHARE_SQL = """
WITH m AS (SELECT bank, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS reviews,
                  CAST(COUNT(*) FILTER (WHERE lower(sentiment_label) = 'negative') AS BIGINT) AS negatives
           FROM scored_reviews WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT bank, month, reviews, negatives, negatives / reviews AS neg_share FROM m
WHERE (SELECT COUNT(DISTINCT month) FROM m) >= 2
"""

MONTHLY_BANK_KPIS_SQL = """
SELECT bank, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS reviews,
       AVG(rating) AS avg_rating,
       COUNT(*) FILTER (WHERE lower(sentiment_label) = 'positive') / COUNT(*) AS pos_share,
       COUNT(*) FILTER (WHERE lower(sentiment_label) = 'negative') / COUNT(*) AS neg_share
FROM scored_reviews WHERE date IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_MIX_SQL = """
WITH l AS (SELECT DISTINCT sentiment_label FROM scored_reviews WHERE sentiment_label IS NOT NULL),
     b AS (SELECT bank, COUNT(*) AS total FROM scored_reviews WHERE sentiment_label IS NOT NULL GROUP BY bank),
     c AS (SELECT bank, sentiment_label, COUNT(*) AS n FROM scored_reviews WHERE sentiment_label IS NOT NULL GROUP BY 1, 2)
SELECT b.bank, l.sentiment_label, 100.0 * COALESCE(c.n, 0) / b.total AS pct
FROM b CROSS JOIN l LEFT JOIN c ON c.bank = b.bank AND c.sentiment_label = l.sentiment_label
"""

TOP_THEMES_SQL = """
WITH t AS (SELECT bank, identified_theme AS theme, CAST(COUNT(*) AS BIGINT) AS count, MIN(review_id) AS first_id
           FROM scored_reviews
           WHERE identified_theme IS NOT NULL AND NOT regexp_full_match(identified_theme, '\\s*')
           GROUP BY 1, 2)
SELECT bank, CAST(r AS INTEGER) AS rank, theme, count
FROM (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY count DESC, first_id) AS r FROM t) WHERE r <= 8
"""

THEME_SENTIMENT_CROSSTAB_SQL = """
WITH t AS (SELECT bank, identified_theme AS theme, lower(sentiment_label) AS label, CAST(COUNT(*) AS BIGINT) AS n
           FROM scored_reviews
           WHERE identified_theme IS NOT NULL AND NOT regexp_full_match(identified_theme, '\\s*')
           GROUP BY 1, 2, 3)
SELECT bank, theme, label, n, n / SUM(n) OVER (PARTITION BY bank, theme) AS share FROM t
"""

KEYWORD_MENTIONS_SQL = """
SELECT bank, CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(*) FILTER (WHERE contains(lower(review_text), 'slow') OR contains(lower(review_text), 'loading')
                             OR contains(lower(review_text), 'transfer')) AS BIGINT) AS mentions,
       100.0 * COUNT(*) FILTER (WHERE contains(lower(review_text), 'slow') OR contains(lower(review_text), 'loading')
                                OR contains(lower(review_text), 'transfer')) / COUNT(*) AS pct_mentions
FROM scored_reviews GROUP BY bank
"""
