"""Phrases that set the reviews of one theme apart from a bank's other reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text, sql_normalize
from revlens.operators.themes import Taxonomy, assign_theme, theme_sql
from revlens.sources.tables import written

MIN_WORDS = 2
MAX_WORDS = 5
MIN_REVIEWS = 2
TOP_PHRASES = 20
SCORE_DECIMALS = 6


def word_runs(words: str, low: int = MIN_WORDS, high: int = MAX_WORDS) -> Column:
    """All different runs of ``low`` to ``high`` neighbours in an array of words, joined by spaces."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
        found = F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))
        return F.when(F.size(words) >= n, found).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*(runs(n) for n in range(low, high + 1))))


def log_likelihood(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """How unlikely it is that a phrase in ``a`` of ``size_a`` and ``b`` of ``size_b`` texts has one rate (Dunning's G2)."""
    found, texts = a + b, size_a + size_b

    def part(seen: Column, size: Column, rest: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (size * rest / texts))).otherwise(F.lit(0.0))

    missing = texts - found
    return F.lit(2.0) * (
        part(a, size_a, found) + part(b, size_b, found) + part(size_a - a, size_a, missing) + part(size_b - b, size_b, missing)
    )


def theme_phrases(reviews: DataFrame, taxonomy: Taxonomy, k: int = TOP_PHRASES) -> DataFrame:
    """Per bank and theme, the ``k`` phrases that most mark the theme's reviews.

    A phrase that only occurs inside a longer one, with the same counts, is left out.
    The longer phrase then has a run one word longer with the same counts too, so each
    phrase only has to name its two runs that are one word shorter.
    """
    texts = assign_theme(reviews.select("bank", "review_text"), taxonomy, "review_text")
    texts = written(texts.select("bank", "theme", normalize_text("review_text").alias("_text")), "themed").where("_text != ''")
    found = texts.select("bank", "theme", F.split("_text", " ").alias("_words"))
    found = found.select("bank", "theme", F.explode_outer(word_runs("_words")).alias("phrase")).where("phrase IS NOT NULL")
    counts = found.groupBy("bank", "phrase", "theme").agg(F.count(F.lit(1)).alias("reviews"))
    others = F.sum("reviews").over(Window.partitionBy("bank", "phrase")) - F.col("reviews")
    sizes = texts.groupBy("bank", "theme").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_other_size", F.sum("_size").over(Window.partitionBy("bank")) - F.col("_size"))
    marked = counts.withColumn("_others", others).where(F.col("reviews") >= MIN_REVIEWS).join(sizes, ["bank", "theme"])
    marked = written(marked.where(F.col("reviews") * F.col("_other_size") > F.col("_others") * F.col("_size")), "phrases")

    words = F.split("phrase", " ")
    shorter = F.array(
        F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " ")
    )
    inner = marked.where(F.size(words) > MIN_WORDS).select("bank", "theme", "reviews", "_others", F.explode(shorter).alias("phrase"))
    whole = marked.join(inner, ["bank", "theme", "phrase", "reviews", "_others"], "left_anti")

    score = log_likelihood(*(F.col(c).cast("double") for c in ("reviews", "_others", "_size", "_other_size")))
    scored = whole.withColumn("score", F.round(score, SCORE_DECIMALS))
    best = Window.partitionBy("bank", "theme").orderBy(F.col("score").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("bank", "theme", F.col("rank").cast("int"), "phrase", "reviews", "score")


# -- reference SQL (DuckDB) ------------------------------------------------------

THEME_PHRASES_SQL = f"""
WITH t AS ({theme_sql('scored_reviews', 'review_id', 'review_text')}),
d AS (SELECT review_id, bank, theme, string_split({sql_normalize('review_text')}, ' ') AS w
      FROM scored_reviews JOIN t ON t.id = review_id WHERE {sql_normalize('review_text')} != ''),
f AS (SELECT DISTINCT review_id, bank, theme, array_to_string(w[i:i + k - 1], ' ') AS phrase
      FROM (SELECT d.*, k, unnest(range(1, len(w) - k + 2)) AS i FROM d, range(2, 6) AS r(k))),
n AS (SELECT bank, theme, COUNT(*) AS sa, SUM(COUNT(*)) OVER (PARTITION BY bank) - COUNT(*) AS sb FROM d GROUP BY bank, theme),
c AS (SELECT bank, theme, phrase, COUNT(*) AS a, SUM(COUNT(*)) OVER (PARTITION BY bank, phrase) - COUNT(*) AS b
      FROM f GROUP BY bank, theme, phrase),
m AS (SELECT *, sa + sb AS n, a + b AS m FROM c JOIN n USING (bank, theme) WHERE a >= 2 AND a * sb > b * sa),
i AS (SELECT bank, theme, a, b, unnest([array_to_string(w[:-2], ' '), array_to_string(w[2:], ' ')]) AS phrase
      FROM (SELECT *, string_split(phrase, ' ') AS w FROM m)),
x AS (SELECT * FROM m ANTI JOIN i USING (bank, theme, phrase, a, b)),
s AS (SELECT *, round(2 * (a * ln(a / (sa * m / n)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (sb * m / n)) END
        + CASE WHEN sa = a THEN 0 ELSE (sa - a) * ln((sa - a) / (sa * (n - m) / n)) END
        + CASE WHEN sb = b THEN 0 ELSE (sb - b) * ln((sb - b) / (sb * (n - m) / n)) END), 6) AS score FROM x)
SELECT bank, theme, CAST(row_number() OVER (PARTITION BY bank, theme ORDER BY score DESC, phrase) AS INTEGER) AS rank,
       phrase, CAST(a AS BIGINT) AS reviews, score
FROM s QUALIFY rank <= 20
"""
