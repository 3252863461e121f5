"""Lexicon scoring, themes and TF-IDF against brute-force Python on real and made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from revlens import jobs
from revlens.operators import tfidf
from revlens.operators.themes import DEFAULT_THEME, Taxonomy, assign_theme
from revlens.sources.tables import Tables
from tests import reference_impl as ref

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_themes_match_brute_force(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    rows = [(r.theme, r.priority, r.keyword) for r in t.theme_keywords.collect()]
    got = {r.review_id: r.theme for r in jobs.assign_theme(spark, t.base).collect()}
    for r in t.scored_reviews.select("review_id", "review_text").collect():
        assert got[r.review_id] == ref.theme(r.review_text, rows), r.review_text


def test_theme_examples(spark):
    taxonomy = Taxonomy(
        [
            ("Account Access Issues", 1, "login"),
            ("Account Access Issues", 1, "otp"),
            ("Account Access Issues", 1, "fingerprint"),
            ("Transaction Performance", 2, "slow"),
            ("Transaction Performance", 2, "hang"),
            ("UI & Design", 3, "ui"),
            ("Feature Requests", 5, "fingerprint"),
            ("Feature Requests", 5, "add"),
            ("Feature Requests", 5, "budget"),
        ]
    )
    cases = {
        "Login loops since Monday, no otp by text": "Account Access Issues",
        "fingerprint": "Account Access Issues",
        "Fingerprint gone; want a budget planner and budget alerts, add both": "Feature Requests",
        "quick": "UI & Design",
        "change": "Transaction Performance",
        "ok": "General Feedback",
        "ጥሩ": "General Feedback",
    }
    df = spark.createDataFrame(list(cases.items()), "t string, want string")
    for r in assign_theme(df, taxonomy, "t").collect():
        assert r.theme == r.want, r.t


def _corpora(rows, key):
    groups = defaultdict(list)
    for r in rows:
        g = key(r)
        if g is not None:
            groups[g].append((r.review_id, r.review_text))
    return groups


@pytest.mark.parametrize("scale", SCALES)
def test_tfidf_weights_match_brute_force(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    stop = set(tfidf.load_stop_words(t.stop_words))
    rows = t.scored_reviews.select("review_id", "review_text", "bank").collect()
    want = {}
    for bank, docs in _corpora(rows, lambda r: r.bank).items():
        for doc, w in ref.tfidf(docs, stop).items():
            for term, x in w.items():
                want[(doc, term)] = (bank, x)
    got = {(r.review_id, r.term): (r.bank, r.weight) for r in jobs.tfidf_weights(spark, t.base).collect()}
    assert set(got) == set(want)
    for k, (bank, x) in want.items():
        assert got[k][0] == bank
        assert got[k][1] == pytest.approx(x, abs=1e-9)


def _assert_ranked(got_rows, want_rows):
    got = [(r[0], r[1]) for r in got_rows]
    want = [(r[0], r[1]) for r in want_rows]
    assert got == want
    for g, w in zip(got_rows, want_rows):
        assert g[2] == pytest.approx(w[2], abs=2e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_top_keywords_match_brute_force(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    stop = set(tfidf.load_stop_words(t.stop_words))
    rows = t.scored_reviews.select("review_id", "review_text").collect()
    want = ref.top_terms(ref.tfidf([(r.review_id, r.review_text) for r in rows], stop), 20)
    got = [(r["rank"], r.term, r.score) for r in jobs.top_keywords(spark, t.base).orderBy("rank").collect()]
    _assert_ranked(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_segment_keywords_match_brute_force(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    stop = set(tfidf.load_stop_words(t.stop_words))
    rows = t.scored_reviews.select("review_id", "review_text", "bank", "sentiment_label").collect()

    def segment(r):
        label = (r.sentiment_label or "").lower()
        return (r.bank, label) if label in ("positive", "negative") else None

    got = defaultdict(list)
    for r in jobs.segment_keywords(spark, t.base).collect():
        got[(r.bank, r.segment)].append((r["rank"], r.term, r.score))
    want_keys = set()
    for key, docs in _corpora(rows, segment).items():
        want = ref.top_terms(ref.tfidf(docs, stop), 10)
        if want:
            want_keys.add(key)
            _assert_ranked(sorted(got[key]), want)
    assert set(got) == want_keys


def test_themes_of_fifty_thousand_keywords(spark):
    # Made-up keywords and texts.
    rng = random.Random(4)
    word = lambda low, high: "".join(rng.choice("abcdefg'") for _ in range(rng.randint(low, high)))
    entries = [(f"theme {i % 7}", i % 7, word(5, 9)) for i in range(50_000)] + [("theme 1", 1, "ab c"), ("theme 2", 2, "ab c")]
    taxonomy = Taxonomy(entries)
    texts = [" ".join(word(1, 12) for _ in range(rng.randint(1, 8))) for _ in range(150)] + [None, "", "xyz", "ab c"]
    df = spark.createDataFrame([*enumerate(texts)], "id long, t string")
    got = {r.id: r.theme for r in assign_theme(df, taxonomy, "t").collect()}
    for i, text in enumerate(t or "" for t in texts):
        hits = [(sum(w in text for w in words), -rank, theme) for rank, (_, theme, words) in enumerate(taxonomy.themes)]
        best = max(hits)
        assert got[i] == (best[2] if best[0] else DEFAULT_THEME)
