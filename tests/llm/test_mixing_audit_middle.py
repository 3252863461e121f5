"""Source mixing, the filter audit and fill-in-the-middle against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from revlens.llm import fill_in_middle, filter_audit, source_mixing

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, source string, size int, part string, n string"
WORDS = ["Tea", "and", "the", "RIVER", "gr端n", "汉字", "x#", "of", "bread", "ol"]
TEXTS = [None, "", " \n\t\n", "a", "\n", "no end\nof line", "one <P> tag\nhere", "é\r\nü\n\n", "w " * 400, "same text\n" * 3, "same text\n" * 3]
TEXTS += ["".join(RNG.choice(WORDS) + RNG.choice([" ", " ", "\n", " "]) for _ in range(RNG.choice([8, 40, 90, 300]))) for _ in range(70)]


def frame(spark, texts, first=0):
    rows = [(i + first, t, ["a", "b", None, "", "a"][i % 5], 1, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shares(sizes: dict, weights: dict, most: int) -> dict:
    """Share the sum of all sizes by weight, and what full sources can't take again among the others."""
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(weights)
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in free)
        free = {s for s in free if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("weights", [{"a": 5, "b": 2, "": 1, None: 5}, {"a": 1, "b": 100, None: 3}])
def test_sources_reach_their_targets(spark, docs, weights):
    table = spark.createDataFrame([*weights.items()], "source string, weight int")
    rows = source_mixing.words_taken(docs, table).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = shares(sizes, weights, 3)
    assert len(rows) == len(TEXTS) and taken.total() == sizes.total()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= source_mixing.PACKET_WORDS for s in sizes)
    assert sorted(rows, key=str) == sorted(source_mixing.words_taken(docs.repartition(7), table).collect(), key=str)


def test_mix_is_one_stream_in_proportion(spark):
    docs = frame(spark, ["w " * RNG.randint(1, 60) for _ in range(600)]).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "x").otherwise("y"))
    weights = spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    rows = sorted(source_mixing.mix_order(docs, weights).collect(), key=lambda r: r.position)
    at, got = 0, Counter()
    for r in rows:
        assert r.position == at
        at += r.words
        got[r.source] += r.words
        assert abs(got["x"] - got["y"]) <= 120
    assert any(r.epoch for r in rows)


def test_repeated_rows_and_empty_table_mix(spark, docs, empty):
    table = spark.createDataFrame([("a", 1)], "source string, weight int")
    twice = source_mixing.words_taken(docs.union(docs), table)
    assert twice.count() == 2 * len(TEXTS) and twice.where("source = 'b' AND taken > 0").isEmpty()
    assert source_mixing.words_taken(empty, table).count() == 0


def test_gallop_and_combinations():
    for _ in range(300):
        lists = [sorted(RNG.sample(range(60), RNG.randint(0, 40))) for _ in range(4)]
        want = Counter(sum(1 << k for k, ids in enumerate(lists) if i in ids) for i in range(60))
        del want[0]
        assert filter_audit.combinations(lists) == want
        at, bound = RNG.randint(0, len(lists[0])), RNG.randint(0, 70)
        if at < len(lists[0]) and lists[0][at] < bound:
            assert filter_audit.gallop(lists[0], at, bound) == sum(i < bound for i in lists[0])


def test_filter_audit(spark, docs, empty):
    labels = [(i, i % 2 if i % 7 else None, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_audit.failures(docs, filter_audit.text_rules(), "E", table)
    got = {(r.part, r.filter_order, r.step): r[3:] for r in filter_audit.audit(rows, "ABCDE").collect()}
    marks, fails, parts = {i: (q == 1, t == 1) for i, q, t in labels}, {}, defaultdict(list)
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)), text in [t or "" for t in TEXTS[:i]],
        ]
        fails[i] = {name for name, failed in zip("ABCDE", tests) if failed}
        parts[["a", "b", "", "", "a"][i % 5]].append(i)
    want, removals = {}, Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone = failing & left
                left -= gone
                removals[part, name] += len(gone)
                lost = [sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                alone = sum(fails[i] == {name} for i in ids)
                want[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), alone, *lost)
    assert got == {key: (*value, removals[key[0], key[1][key[2] - 1]]) for key, value in want.items()}
    none = filter_audit.failures(empty, filter_audit.text_rules(), "E", table)
    assert filter_audit.audit(none, "ABCDE").count() == 0


def test_repeated_and_missing_ids_in_the_audit(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    odd = docs.union(docs).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    rows = filter_audit.audit(filter_audit.failures(odd, filter_audit.text_rules(), "E", labels), "ABCDE").where("step = 1")
    totals = {r.part: r.kept + r.removed for r in rows.collect()}
    assert sum(totals.values()) == len(TEXTS) + 1


def rearranged(i: int, text: str) -> tuple:
    h = [int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    return len(lines), form, len(p), len(m), f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}"


@pytest.mark.parametrize("piece_bytes", [1 << 16, 40])
def test_middles_move_and_come_back(docs, monkeypatch, piece_bytes):
    monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", piece_bytes)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {i: rearranged(i, t or "") for i, t in enumerate(TEXTS)}
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    got = {r.doc_id: r for r in fill_in_middle.digests(docs.union(docs.where("doc_id = 12"))).collect()}
    for i, (n, form, prefix, middle, output) in want.items():
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(TEXTS[i] or ""))
    texts = {r.doc_id: (r.n, r.form, r.text) for r in fill_in_middle.fill_in_middle(docs).collect()}
    assert texts == {i: (n, form, output) for i, (n, form, _, _, output) in want.items()}


def test_middles_of_odd_tables(spark, docs, empty):
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id") % 3))
    rows = fill_in_middle.digests(twice)
    assert rows.count() == 2 * len(TEXTS)
    want = Counter(hashlib.sha256((t or "").encode()).hexdigest() for t in TEXTS * 2)
    assert Counter(r.restored_sha256 for r in rows.collect()) == want
    assert fill_in_middle.digests(empty).count() == fill_in_middle.fill_in_middle(empty).count() == 0


def test_long_text_moves_in_pieces(spark):
    text = "".join(f"line {i} of a long text\n" for i in range(200_000))
    row = fill_in_middle.digests(frame(spark, [text])).first()
    assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.n == 200_000
