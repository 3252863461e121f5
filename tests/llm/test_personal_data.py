"""Patterns learned from the words in front of identifiers. All contact details are made up for the tests."""

import random

from revlens.llm import personal_data


def found_values(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = personal_data.find_spans(docs).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans if s.learned] for r in rows}


def test_rare_patterns_and_second_round(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [f"{word()} mail: user{i}@host.example {word()}" for i in range(6000)]
    # Six of 6,006 seeds stand behind "ring"; its other values are known from then on and lead to "desk".
    texts += [f"{word()} ring +1 555 020 {i:04d} {word()}" for i in range(6)]
    texts += [f"{word()} ring 555 03{i:02d} {word()}" for i in range(6)]
    texts += [f"{word()} desk 555 03{i:02d} {word()}" for i in range(6)]
    first = len(texts)
    texts += [f"{word()} desk 555 0999 {word()}", f"{word()} since 1999 {word()}"]
    found = found_values(spark, texts)
    assert found[6006] == [("phone", "555 0300")] and found[first] == [("phone", "555 0999")] and found[first + 1] == []


def test_long_gaps_and_long_values(spark):
    long_value = " ".join(["555"] * 60)
    texts = [f"ünten phone:{' ' * 500}+1 555 020 {i:04d}" for i in range(8)] + [f"phone:{' ' * 700}{long_value} end", "汉字 " * 400_000 + "phone: 5550199"]
    found = found_values(spark, texts)
    assert found[8] == [("phone", long_value)] and found[9] == [("phone", "5550199")]
