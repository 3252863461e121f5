"""Rule-based business themes.

A theme's hits are the number of its distinct keywords found as substrings of
the normalised text (``quick`` hits ``ui``). The theme with most hits wins,
ties go to the lower priority number, and no hit gives the default theme.

The taxonomy is compiled into projections, without a shuffle or join. A small one
becomes one ``contains`` test per keyword. With many keywords, every substring as
long as some keyword is looked up in a hash set of the keywords of that length, so
the cost depends on the number of different lengths, not on that of keywords.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text, sql_normalize

DEFAULT_THEME = "General Feedback"

# Up to this many keywords are tested one by one.
FEW_KEYWORDS = 500
# The taxonomy is part of every task, so its size is checked.
MAX_TAXONOMY_ROWS = 1_000_000


class Taxonomy:
    """Themes in priority order, each with its distinct keywords."""

    def __init__(self, entries: Iterable[tuple[str, int, str]]):
        themes: dict[str, tuple[int, set[str]]] = {}
        for theme, priority, keyword in entries:
            prio, words = themes.get(theme, (priority, set()))
            words.add(keyword)
            themes[theme] = (min(prio, priority), words)
        self.themes = sorted(((p, t, sorted(w)) for t, (p, w) in themes.items()), key=lambda x: (x[0], x[1]))

    @classmethod
    def from_table(cls, keywords: DataFrame) -> "Taxonomy":
        """Load a ``(theme, priority, keyword)`` table, checking that it is small."""
        rows = keywords.select("theme", "priority", "keyword").limit(MAX_TAXONOMY_ROWS + 1).collect()
        if len(rows) > MAX_TAXONOMY_ROWS:
            raise ValueError(f"theme taxonomy exceeds {MAX_TAXONOMY_ROWS} rows")
        return cls((r.theme, r.priority, r.keyword) for r in rows)


def _most_hits(df: DataFrame, hits: list[Column], taxonomy: Taxonomy, out_col: str, default: str) -> DataFrame:
    """Add the theme with most hits, given each theme's number of hits; the best one is found once per row."""
    if not hits:
        return df.withColumn(out_col, F.lit(default))
    candidates = F.array(*(
        F.struct(number.alias("hits"), F.lit(-rank).alias("order"), F.lit(theme).alias("theme"))
        for rank, ((_, theme, _), number) in enumerate(zip(taxonomy.themes, hits))
    ))
    best = df.withColumn("_best", F.array_max(candidates))
    return best.withColumn(out_col, F.when(F.col("_best.hits") > 0, F.col("_best.theme")).otherwise(F.lit(default))).drop("_best")


def _in_words(words: Iterable[str]) -> str:
    """SQL test whether ``w`` is one of the words; Spark turns long lists into hash sets."""
    quoted = ("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)
    return f"w IN ({', '.join(quoted)})"


def _theme_by_lookup(df: DataFrame, taxonomy: Taxonomy, out_col: str, default: str) -> DataFrame:
    """Add the theme of the column ``_normalized`` for a taxonomy of many keywords."""
    by_length = defaultdict(set)
    for _, _, words in taxonomy.themes:
        for word in words:
            by_length[len(word)].add(word)
    found = [
        f"IF(length(_normalized) < {n}, array(), filter(transform(sequence(1, greatest(length(_normalized) - {n - 1}, 1)), "
        f"i -> substring(_normalized, i, {n})), w -> {_in_words(sorted(words))}))"
        for n, words in sorted(by_length.items())
    ]
    found = df.withColumn("_found", F.expr(f"array_distinct(flatten(array({', '.join(found)})))"))
    hits = [F.expr(f"size(filter(_found, w -> {_in_words(words)}))") for _, _, words in taxonomy.themes]
    return _most_hits(found, hits, taxonomy, out_col, default).drop("_found")


def assign_theme(
    df: DataFrame, taxonomy: Taxonomy, text_col: str, out_col: str = "theme", default: str = DEFAULT_THEME
) -> DataFrame:
    """Add the theme of raw text in ``text_col``.

    The normalised text is computed once as a column, so the keyword tests
    all read it instead of re-running the normalisation.
    """
    normalized = df.withColumn("_normalized", normalize_text(text_col))
    if sum(len(words) for _, _, words in taxonomy.themes) > FEW_KEYWORDS:
        return _theme_by_lookup(normalized, taxonomy, out_col, default).drop("_normalized")
    # Keywords are tested from a list: code written out for each of them would be too long for the JVM to compile.
    hits = [
        F.size(F.filter(F.array(*map(F.lit, words)), lambda w: F.col("_normalized").contains(w))) for _, _, words in taxonomy.themes
    ]
    return _most_hits(normalized, hits, taxonomy, out_col, default).drop("_normalized")


# -- reference SQL (DuckDB) ------------------------------------------------------

def theme_sql(source: str, id_col: str, text_col: str) -> str:
    """DuckDB query giving ``(id, theme)`` for every row of ``source``."""
    return f"""
WITH n AS (SELECT {id_col} AS id, {sql_normalize(text_col)} AS t FROM {source}),
     k AS (SELECT DISTINCT theme, keyword FROM theme_keywords),
     p AS (SELECT theme, MIN(priority) AS priority FROM theme_keywords GROUP BY theme),
     h AS (SELECT n.id, k.theme, COUNT(*) AS hits FROM n JOIN k ON contains(n.t, k.keyword) GROUP BY 1, 2),
     best AS (SELECT id, theme FROM h JOIN p USING (theme)
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY hits DESC, p.priority, h.theme) = 1)
SELECT n.id, COALESCE(best.theme, '{DEFAULT_THEME}') AS theme FROM n LEFT JOIN best USING (id)
"""


ASSIGN_THEME_SQL = f"""
SELECT id AS review_id, theme FROM ({theme_sql('scored_reviews', 'review_id', 'review_text')})
"""
