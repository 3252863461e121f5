"""Topics of short texts: how well they separate, and what every text gets."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

from revlens import jobs
from revlens.functions.text import normalize_text
from revlens.operators import tfidf, topics
from revlens.session import job_dir
from revlens.sources.snapshots import Snapshots


def test_topics_of_reviews_without_a_theme(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    reviews = spark.read.parquet(f"{data_dir}/scored_reviews.parquet").where("identified_theme = 'General Feedback'")
    stop = set(tfidf.load_stop_words(spark.read.parquet(f"{data_dir}/stop_words.parquet")))
    texts = {r.review_id: r.t for r in reviews.select("review_id", normalize_text("review_text").alias("t")).collect()}
    words = {i: {w for w in t.split(" ") if w} - stop for i, t in texts.items()}
    got = {r.review_id: r.topic for r in jobs.discover_topics(spark, data_dir).collect()}
    assert set(got) == {i for i, w in words.items() if w} and set(got.values()) <= set(range(1, 11))

    by_text, members, shared = defaultdict(set), defaultdict(list), {True: [], False: []}
    for i, topic in got.items():
        by_text[texts[i]].add(topic)
        members[topic].append(i)
    assert all(len(found) == 1 for found in by_text.values())
    assert max(map(len, members.values())) <= len(got) / 2
    for a, b in combinations(got, 2):
        shared[got[a] == got[b]].append(bool(words[a] & words[b]))
    same, other = (sum(shared[k]) / len(shared[k]) for k in (True, False))
    assert same >= 2 * other

    report = Snapshots(spark, job_dir(spark, "reports", "topics")).read("topics").collect()
    assert {r.topic: r.reviews for r in report} == {topic: len(ids) for topic, ids in members.items()}
    for r in report:
        own = set().union(*(words[i] for i in members[r.topic]))
        assert len(r.terms) == min(10, len(own)) and set(r.terms) <= own


def test_topics_of_odd_texts(spark):
    # Made-up texts: two clear subjects, one text without words, one without letters.
    texts = ["card card blocked", "blocked card abroad"] * 9 + ["loan rate high", "high loan fee"] * 9 + [None, "!!", "the"]
    df = spark.createDataFrame([*enumerate(texts)], "id long, t string")
    rows = topics.text_words(df, "id", "t", ["the"])
    got = {r.id: r.topic for r in topics.assign_topics(rows, topics.fit(rows, topics=2)).collect()}
    assert sorted(got) == list(range(36))
    assert {got[i] for i in range(18)} ^ {got[i] for i in range(18, 36)} == {1, 2}
    none = topics.text_words(df.limit(0), "id", "t", [])
    assert topics.assign_topics(none, topics.fit(none)).count() == 0
