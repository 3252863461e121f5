"""Theme effects against numpy's least squares, and banks whose themes can't be told apart."""

from __future__ import annotations

import os

import numpy as np
import pytest

from revlens import jobs
from revlens.operators.roadmap import roadmap_priorities
from revlens.operators.themes import Taxonomy
from tests.reference_impl import normalize


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_effects_match_least_squares(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).collect()
    keywords = {}
    for row in read("theme_keywords"):
        keywords.setdefault(row.theme, set()).add(row.keyword)
    banks = {}
    for row in read("scored_reviews"):
        if row.rating is not None and 1 <= row.rating <= 5:
            text = normalize(row.review_text)
            banks.setdefault(row.bank, []).append((row.rating, {t for t, words in keywords.items() if any(w in text for w in words)}))
    want = {}
    for bank, rows in banks.items():
        themes = sorted(set().union(*(found for _, found in rows)))
        x = np.array([[1.0, *(t in found for t in themes)] for _, found in rows])
        y = np.array([stars for stars, _ in rows], float)
        effects = np.linalg.lstsq(x, y, rcond=None)[0][1:] if np.linalg.matrix_rank(x) == x.shape[1] else [None] * len(themes)
        for i, (theme, effect) in enumerate(zip(themes, effects), start=1):
            want[bank, theme] = (int(x[:, i].sum()), effect, None if effect is None else -effect * x[:, i].sum() / len(y))
    got = {(r.bank, r.theme): (r.mentions, r.effect, r.gain) for r in jobs.roadmap_priorities(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (mentions, effect, gain) in want.items():
        assert got[key][0] == mentions
        if effect is None:
            assert got[key][1:] == (None, None), key
        else:
            assert got[key][1:] == pytest.approx((effect, gain), abs=2e-6), key


def test_themes_that_always_come_together(spark):
    taxonomy = Taxonomy([("Speed", 1, "slow"), ("Login", 2, "login")])
    # Made-up reviews: bank A always mentions both themes, B has one review with a theme and one without text.
    rows = [("A", "slow login", 1), ("A", "fine", 5), ("B", "slow", 2), ("B", None, 5), ("B", "slow", None), ("C", "fine", 3)]
    df = spark.createDataFrame(rows, "bank string, review_text string, rating int")
    got = sorted(map(tuple, roadmap_priorities(df, taxonomy).collect()))
    assert got == [("A", "Login", 1, None, None), ("A", "Speed", 1, None, None), ("B", "Speed", 1, -3.0, 1.5)]
    assert roadmap_priorities(df.limit(0), taxonomy).count() == 0
