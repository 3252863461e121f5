"""Grouped TF-IDF keyword extraction.

Every group (a bank, a bank and segment, or the whole corpus) is fitted on
its own: own document count ``N``, own vocabulary and own document
frequencies. Per group:

1. normalise each text and drop empty results; ``N`` is the number left;
2. tokens are runs of two or more ``[a-z0-9]``; stop words are removed first,
   then adjacent remaining tokens form bigrams;
3. keep terms with ``min_df <= df <= max_df * N``, then the ``max_features``
   terms with the largest total count (ties: term ascending);
4. ``weight = tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per text over
   the kept terms.

Plan shape. Term counts per text are computed inside the row (sort, then run
lengths), so no shuffle is needed to count terms, and written once; all later steps
read those counts instead of the texts. Document frequencies are one
partial-then-final aggregate by ``(group, term)``; ``N`` is a count per group
that reads only the normalised text. The vocabulary is cut per group with a
``row_number`` whose limit Spark applies before the shuffle. Weighting explodes
the in-row counts and joins them to the vocabulary on ``(group, term)``: a
broadcast hash join when the vocabulary (at most ``max_features`` terms per
group) is under a checked size, a shuffle join otherwise. The per-text L2 norm is a
window over the kept terms of each text (unique keys, so no skew).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text, word_tokens
from revlens.sources.tables import written

MIN_DF = 2
MAX_DF = 0.85
MAX_FEATURES = 500
SCORE_DECIMALS = 9
MAX_STOP_WORDS = 100_000


def load_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Read a stop-word table into a parameter list, checking that it is bounded."""
    rows = stop_words.select(column).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list exceeds {MAX_STOP_WORDS} words")
    return sorted({r[0] for r in rows if r[0] is not None})


def _terms(tokens: Column) -> Column:
    """Unigrams plus bigrams of adjacent tokens."""
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, F.concat(tokens, pairs)).otherwise(tokens)


def _with_term_counts(df: DataFrame, terms_col: str, out_col: str = "tfs") -> DataFrame:
    """Add ``array<struct<term, tf>>`` of an array of terms, via sort and run lengths.

    Each intermediate array is its own column so that lambdas read it instead
    of re-evaluating it per element.
    """
    staged = df.withColumn("_sorted", F.array_sort(terms_col)).withColumn("_n", F.size("_sorted"))
    sorted_terms, n = F.col("_sorted"), F.col("_n")
    staged = staged.withColumn(
        "_starts",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i <= n)
            & ((i == 1) | (F.element_at(sorted_terms, i) != F.element_at(sorted_terms, F.greatest(i - 1, F.lit(1))))),
        ),
    )
    starts = F.col("_starts")
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(n + 1))
    runs = F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(F.element_at(sorted_terms, a).alias("term"), (b - a).cast("long").alias("tf")),
    )
    empty = F.array().cast("array<struct<term:string,tf:bigint>>")
    return staged.withColumn(out_col, F.when(n > 0, runs).otherwise(empty)).drop("_sorted", "_n", "_starts")


def prepare_corpus(
    df: DataFrame, group_cols: Sequence[str], id_col: str, text_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Texts with in-row term counts ``tfs`` and ``_kept``: whether the normalised text is non-empty.

    Texts whose normalised form is empty are flagged rather than filtered: a
    filter on the normalisation would be pushed into the scan and run there a
    second time; flagged texts simply contribute no terms.
    """
    docs = df.filter(F.col(text_col).isNotNull()).select(
        *[F.col(c) for c in group_cols], F.col(id_col), normalize_text(text_col).alias("_norm")
    )
    docs = docs.withColumn("_kept", F.col("_norm") != "")
    docs = docs.withColumn("_words", word_tokens("_norm"))
    docs = docs.withColumn("_tokens", F.filter("_words", lambda t: ~t.isin(*stop_words)))
    docs = docs.withColumn("_terms", _terms(F.col("_tokens")))
    return _with_term_counts(docs, "_terms").select(*group_cols, id_col, "_kept", "tfs")


def _explode_terms(corpus: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per (text, term) as ``t``.

    ``explode_outer`` plus a NULL filter instead of ``explode``: for ``explode``
    the optimizer infers a ``size(tfs) > 0`` filter and pushes it towards the
    scan, where it would evaluate the whole tokenisation a second time.
    """
    return corpus.select(*keep, F.explode_outer("tfs").alias("t")).filter(F.col("t").isNotNull())


def fit_vocabulary(
    corpus: DataFrame,
    group_cols: Sequence[str],
    min_df: int = MIN_DF,
    max_df: float = MAX_DF,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Per group: kept terms with their ``idf`` (``group..., term, idf``)."""
    exploded = _explode_terms(corpus, group_cols)
    stats = exploded.groupBy(*group_cols, F.col("t.term").alias("term")).agg(
        F.count(F.lit(1)).alias("df"), F.sum("t.tf").alias("total")
    )
    sizes = corpus.groupBy(*group_cols).agg(F.count_if("_kept").alias("n_docs"))
    terms = stats.join(sizes, list(group_cols))
    eligible = terms.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("n_docs")))
    by_count = Window.partitionBy(*group_cols).orderBy(F.col("total").desc(), F.col("term").asc())
    kept = eligible.withColumn("_rank", F.row_number().over(by_count)).filter(F.col("_rank") <= max_features)
    idf = F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return kept.select(*group_cols, "term", idf.alias("idf"))


def tfidf_weights(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    text_col: str,
    stop_words: Sequence[str],
    min_df: int = MIN_DF,
    max_df: float = MAX_DF,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """One row ``(group..., id, term, weight)`` per kept term of every text."""
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("tfidf_weights needs at least one group column; use a constant column for one corpus")
    corpus = written(prepare_corpus(df, group_cols, id_col, text_col, stop_words), "terms")
    vocab = fit_vocabulary(corpus, group_cols, min_df, max_df, max_features)
    long_form = _explode_terms(corpus, [*group_cols, id_col]).select(
        *group_cols, id_col, F.col("t.term").alias("term"), F.col("t.tf").alias("tf")
    )
    raw = F.col("tf") * F.col("idf")
    length = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*group_cols, id_col)))
    weighted = long_form.join(vocab, [*group_cols, "term"]).withColumn("weight", raw / length)
    return weighted.select(*group_cols, id_col, "term", "weight").filter(F.col("weight") > 0)


def top_terms(
    weights: DataFrame, group_cols: Sequence[str], k: int, decimals: int = SCORE_DECIMALS
) -> DataFrame:
    """Top ``k`` terms per group by summed weight (``group..., rank, term, score``).

    Scores are rounded before ranking so that summation order cannot flip ties;
    ties go to the term that sorts first.
    """
    group_cols = list(group_cols)
    scores = weights.groupBy(*group_cols, "term").agg(F.round(F.sum("weight"), decimals).alias("score"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("score").desc(), F.col("term").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*group_cols, F.col("rank").cast("int"), "term", "score")


def group_keywords(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    text_col: str,
    stop_words: Sequence[str],
    k: int,
    **fit_options,
) -> DataFrame:
    """TF-IDF fitted per group, then the top ``k`` terms of each group."""
    weights = tfidf_weights(df, group_cols, id_col, text_col, stop_words, **fit_options)
    return top_terms(weights, group_cols, k)
