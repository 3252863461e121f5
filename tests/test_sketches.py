"""The one-pass summaries against their error bounds, checked with exact counts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from revlens import jobs
from revlens.operators import tfidf
from revlens.sources.tables import Tables
from tests.reference_impl import normalize

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_rating_quartiles_within_rank_bound(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    ratings = defaultdict(list)
    for r in t.scored_reviews.select("bank", "rating").collect():
        if r.rating is not None:
            ratings[r.bank].append(r.rating)
    got = {r.bank: r for r in jobs.approx_rating_quantiles(spark, t.base).collect()}
    assert set(got) == set(ratings)
    for bank, values in ratings.items():
        values.sort()
        n = len(values)
        assert got[bank].n == n
        for p, q in ((0.25, got[bank].q25), (0.5, got[bank].q50), (0.75, got[bank].q75)):
            assert q in values
            first = values.index(q) + 1
            last = n - values[::-1].index(q)
            target = p * n
            assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_texts_within_five_percent(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    keys = defaultdict(set)
    counts = Counter()
    for r in t.scored_reviews.select("bank", "review_text").collect():
        if r.review_text is not None:
            counts[r.bank] += 1
            keys[r.bank].add(r.review_text.strip().lower())
    got = {r.bank: r for r in jobs.approx_distinct_texts(spark, t.base).collect()}
    assert set(got) == set(counts)
    for bank, exact in keys.items():
        assert got[bank].reviews == counts[bank]
        assert abs(got[bank].distinct_texts - len(exact)) <= 0.05 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_terms_bounds(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    stop = set(tfidf.load_stop_words(t.stop_words))
    counts = defaultdict(Counter)
    for r in t.scored_reviews.select("bank", "review_text").collect():
        for tok in re.findall(r"[a-z0-9]{2,}", normalize(r.review_text)):
            if tok not in stop:
                counts[r.bank][tok] += 1
    got = defaultdict(dict)
    for r in jobs.approx_top_terms(spark, t.base).collect():
        got[r.bank][r.term] = r.est_count
    for bank, c in counts.items():
        total = sum(c.values())
        for term, n in c.items():
            if n > 0.01 * total:
                assert term in got[bank]
            if n < 0.005 * total:
                assert term not in got[bank]
        for term, est in got[bank].items():
            assert abs(est - c[term]) <= 0.001 * total
