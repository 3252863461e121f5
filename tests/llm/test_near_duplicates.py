"""Near-duplicate classes against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from revlens.llm import near_duplicates

SCHEMA = "doc_id long, text string"


def family(size: int, seed: int) -> list[str]:
    """Made-up forms: most of the text is shared, and a few people filled in several forms with small changes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    form = [word() for _ in range(450)]
    texts = []
    for _ in range(size // 2):
        fields = {350: [word() for _ in range(12)]}
        for _ in range(2):
            own = {place: [word() for _ in range(8)] for place in (50, 150, 250)}
            filled = {**fields, **own}
            texts.append(" ".join(w for i, x in enumerate(form) for w in [*filled.get(i, []), x]))
    return texts


def plain_sets(texts):
    return [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]


def classes_of(spark, texts, partitions):
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(partitions)).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: r.class_id for r in rows}


def test_texts_of_one_template(spark):
    texts = family(240, 3)
    sets = plain_sets(texts)
    likeness = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(range(len(texts)), 2)}
    similar = [pair for pair, value in likeness.items() if value > 0.84]
    # The template's own shingles weigh less, which takes these pairs to 0.82 and all others to 0.76.
    assert len(similar) == 120 and 0.79 < min(likeness.values())
    found = classes_of(spark, texts, 1)
    assert sum(found[a] == found[b] for a, b in similar) >= 0.9 * len(similar)
    assert len(set(found.values())) >= 120
    assert classes_of(spark, texts, 60) == found


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_joining_links_equal_components_of_all_pairs(similarity):
    rng = np.random.default_rng(11)
    for _ in range(40):
        sets = []
        for _ in range(rng.integers(2, 25)):
            if sets and rng.random() < 0.7:
                old = sets[rng.integers(len(sets))][0]
                ids = np.union1d(old[rng.random(len(old)) < 0.93], rng.integers(0, 500, 2))
            else:
                ids = np.unique(rng.integers(0, 500, 30))
            sets.append((ids.astype(np.uint32), rng.integers(1, 3, len(ids)).astype(np.uint32)))
        matched = rng.random(len(sets)) < 0.3

        def components(links):
            label = [-1 if m else i for i, m in enumerate(matched)]
            for a, b in links:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
            return label

        pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if near_duplicates.weighted_jaccard(*sets[a], *sets[b]) >= similarity]
        links = near_duplicates.joining_links(sets, matched, similarity)
        assert len(links) < len(sets) and components(links) == components(pairs)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = family(60, 5)
    whole = classes_of(spark, texts, 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    assert classes_of(spark, texts, 2) == whole


def test_missing_ids_and_repeated_rows(spark):
    one, two = family(2, 7)
    rows = [(None, one), (None, two), (None, one), (4, None), (4, ""), (5, "a b")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.class_id is None, r.class_docs) for r in found) == [(False, 1), (False, 2), (False, 2), (True, 3), (True, 3), (True, 3)]
