"""How many stars each theme costs a bank, with the other themes held constant."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text
from revlens.operators.themes import Taxonomy

DECIMALS = 6
# The part of a rating that no theme explains.
BASE = ""


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The exact solution of a square linear system, or None if it has no single one."""
    rows = [[Fraction(x) for x in (*row, value)] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r, row in enumerate(rows):
            if r != i and row[i]:
                rows[r] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[-1] for row in rows]


def _effects(sums: pd.DataFrame) -> pd.DataFrame:
    """Effect and gain of every theme of one bank, from the sums over pairs of themes."""
    themes = sorted(set(sums["theme"]))  # the base sorts first
    at = {theme: i for i, theme in enumerate(themes)}
    both = [[0] * len(themes) for _ in themes]
    stars = [0] * len(themes)
    for theme, other, reviews, rating in zip(sums["theme"], sums["other"], sums["reviews"], sums["stars"]):
        both[at[theme]][at[other]] = int(reviews)
        if theme == other:
            stars[at[theme]] = int(rating)
    found = solve(both, stars)
    rows = []
    for theme in themes[1:]:
        mentions = both[at[theme]][at[theme]]
        effect = gain = None
        if found:
            effect = float(round(found[at[theme]], DECIMALS))
            gain = float(round(-found[at[theme]] * mentions / both[0][0], DECIMALS))
        rows.append((sums["bank"].iloc[0], theme, mentions, effect, gain))
    return pd.DataFrame(rows, columns=["bank", "theme", "mentions", "effect", "gain"]).astype({"effect": "float64", "gain": "float64"})


def roadmap_priorities(reviews: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per bank and mentioned theme: its least-squares effect on the stars, and what the mean gains without it.

    The fit only needs, for each pair of themes, how many reviews mention both. Reviews
    with the same themes are counted together first, so what one task solves depends
    on the number of themes alone. The sums are whole numbers and solved exactly;
    effects are NULL for a bank whose themes can't be told apart.
    """
    text = reviews.where(F.col("rating").between(1, 5)).select("bank", "rating", normalize_text("review_text").alias("_text"))
    mentioned = [
        F.when(F.greatest(F.lit(False), F.lit(False), *(F.col("_text").contains(word) for word in words)), F.lit(theme))
        for _, theme, words in taxonomy.themes
    ]
    themes = F.array_compact(F.array(F.lit(BASE), *mentioned))
    alike = text.groupBy("bank", themes.alias("_themes")).agg(F.count(F.lit(1)).alias("_reviews"), F.sum("rating").alias("_stars"))
    # No list is empty, as each has the base. A plain explode would have Spark test that on every
    # text while it reads the table, normalising the text anew for each keyword.
    pairs = alike.withColumn("theme", F.explode_outer("_themes")).withColumn("other", F.explode_outer("_themes"))
    sums = pairs.groupBy("bank", "theme", "other").agg(F.sum("_reviews").alias("reviews"), F.sum("_stars").alias("stars"))
    return sums.groupBy("bank").applyInPandas(_effects, "bank string, theme string, mentions bigint, effect double, gain double")
