"""Corpus operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.llm import (
    byte_bpe, fertility, language_id, line_templates, near_duplicates, packing, personal_data, sharding, substring_dedup, winnowing,
)

SCHEMA = "doc_id long, text string, lang string, source string, head string, at int"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(800)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


PASSAGE = prose(45)
ODD = [None, "", " \n\t ", "x", "один два три", "汉字" * 40, "a " * 90, PASSAGE, PASSAGE + " " + PASSAGE, prose(9000)]
TEXTS = ODD + [prose(30) + " " + PASSAGE + "\n" + prose(30) for _ in range(6)] + [prose(150) for _ in range(20)]


def frame(spark, texts):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs):
    seen, want = {}, {}
    for i, text in enumerate(TEXTS):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at : at + 20]), (i, at)) != (i, at):
                gone |= set(range(at, at + 20))
        want[i] = (b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want and sum(w[2] for w in want.values()) > 300


def test_repeated_rows_are_one_document(docs):
    twice = docs.where("doc_id >= 20").union(docs.where("doc_id >= 20"))
    assert substring_dedup.remove_repeats(twice).agg(F.sum("n_removed")).first()[0] == 0


def test_packing_places_every_token_once(docs):
    path = packing.word_vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, tokens=256).toPandas()
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    assert rows.groupby("doc_id").length.sum().to_dict() == want
    for keys, at in ((["sequence_id"], "offset"), (["doc_id"], "start")):
        ordered = rows.sort_values([*keys, at])
        assert (ordered.groupby(keys).length.cumsum() - ordered.length == ordered[at]).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256


def test_cutting_stock_covers_demand():
    demand = {size: RNG.randint(1, 400) for size in range(1, 65)}
    plan, used = packing.cutting_stock(demand, 64), Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 64
        used.update({size: n * times for size, n in pattern.items()})
    assert used == demand
    assert sum(n for _, n in plan) <= 1.02 * max(sum(s * n for s, n in demand.items()) / 64, sum(n for s, n in demand.items() if s > 32)) + 3


def test_winnowing_keeps_rightmost_minimum(spark):
    text = prose(60) + " same" * 40
    kept = spark.createDataFrame([(text,)], "t string").select(winnowing.winnow(F.col("t")).alias("k")).first().k
    tokens = text.split()
    frames = spark.createDataFrame([(tokens,)], "t array<string>").select(F.transform("t", lambda t: F.xxhash64(t)).alias("h"))
    hashes = frames.select(F.transform(F.sequence(F.lit(1), F.size("h") - 3), lambda i: F.hash(F.slice("h", i, 4))).alias("g")).first().g
    want = {max(j for j in range(i, i + 12) if hashes[j] == min(hashes[i : i + 12])) for i in range(len(hashes) - 11)}
    assert {(1 << 31) - 1 - (k & (1 << 31) - 1) for k in kept} == want


def test_edited_copies(docs):
    rows = {r.doc_id: r for r in winnowing.compare_with_edits(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, other = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        quarter = len(text) // 4
        assert rows[i].edited == text[: len(text) - quarter] + other[:quarter]
    assert all(rows[i].near_edited > 0.4 > rows[i].near_next for i in range(16, 35))


def test_personal_data_by_form_and_by_introduction(spark):
    # Made-up contact lines; 5550100 and the like have no country code, so only the word in front tells.
    texts = [f"{prose(5)} phone: +1 555 010 {i:04d} {prose(5)}" for i in range(40)]
    texts += [f"{prose(3)} phone: 55501{i:02d} end" for i in range(9)] + [None, "", "ann@mail.example at 10.0.0.7, 4111 1111 1111 1111"]
    rows = {r.doc_id: r.spans for r in personal_data.find_spans(frame(spark, texts)).collect()}
    assert [s.kind for s in rows[51]] == ["email", "ip", "card"] and rows[49] == rows[50] == []
    for i in range(40, 49):
        (span,) = rows[i]
        assert span.learned and span.kind == "phone" and texts[i][span.start : span.end] == f"55501{i - 40:02d}"


def test_introduced_numbers_are_masked_whole(spark):
    # Made-up contact lines and numbers.
    numbers = ["555 0138 x2", "12 345 678", "(555) 0138", "555-01-38", "555.0138 ext. 4", "(5550138)", "5550138"]
    texts = [f"{prose(5)} phone: +1 555 010 {i:04d} {prose(5)}" for i in range(40)] + [f"ünten phone: {n}, 3rd floor" for n in numbers]
    rows = personal_data.find_spans(frame(spark, texts)).where("doc_id >= 40").select("doc_id", personal_data.mask().alias("masked")).collect()
    assert {r.doc_id - 40: r.masked for r in rows} == {i: "ünten phone: <phone>, 3rd floor" for i in range(7)}


def test_well_formed_matches_plain_patterns():
    letters = "ab1.@ -+()0%"
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(RNG.choice(letters) for _ in range(40))
        assert [*personal_data._emails(text)] == [m.span() for m in plain.finditer(text)]


def test_boilerplate_lines_go_and_copies_stay(spark):
    texts = [f"{prose(12)}\nTerms of use version {i} apply to this page\n{prose(12)}" for i in range(30)]
    copy = "\n".join(prose(10) for _ in range(4))
    rows = {r.doc_id: r for r in line_templates.drop_boilerplate(frame(spark, texts + [copy] * 30 + [None, ""])).collect()}
    assert all(rows[i].n_dropped == 1 and "Terms" not in rows[i].kept_text for i in range(30))
    assert all(rows[i].kept_text == copy for i in range(30, 60)) and rows[60].kept_text is None and rows[61].kept_text == ""


def test_boilerplate_between_blank_lines_and_in_footers(spark):
    footer = "Subscribe to our weekly letter\nAll content is owned by the publisher\nContact the office for reprints"
    texts = [f"{prose(12)}\n\nShare this page with friends\n\n{prose(12)}\n\n{footer}" for _ in range(15)]
    original = [prose(10) for _ in range(20)]
    copies = ["\n".join(prose(10) if k == i % 20 else line for k, line in enumerate(original)) for i in range(40)]
    rows = {r.doc_id: r for r in line_templates.drop_boilerplate(frame(spark, texts + copies)).collect()}
    assert all(rows[i].kept_text.split("\n") == [line for k, line in enumerate(texts[i].split("\n")) if k not in (2, 6, 7, 8)] for i in range(15))
    assert all(rows[i].kept_text == copies[i - 15] for i in range(15, 55))


def test_frequent_values_of_a_field_stay_variable(spark):
    # Each of 40 days and 40 names occurs 30 times, but no day and name together occur ten times.
    texts = [f"{prose(12)}\nArticle was posted on day{chr(97 + i % 40 // 8)}{chr(97 + i % 8)} by {VOCABULARY[i // 40 + i % 40]}\n{prose(12)}" for i in range(1200)]
    rows = line_templates.drop_boilerplate(frame(spark, texts)).collect()
    assert all(r.n_dropped == 1 and "Article" not in r.kept_text for r in rows)


def test_shards_hold_the_mixture(docs):
    rows = sharding.interleaved_shards(docs, 4).toPandas()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and (rows.groupby("shard").slot.max() + 1 == sizes).all()
    assert rows.groupby([rows.source.fillna("-"), "shard"]).size().groupby(level=0).agg(np.ptp).max() <= 2


def test_quality_counts(docs):
    for r in fertility.quality_verdicts(docs, fertility.pieces_path()).collect():
        words = (TEXTS[r.doc_id] or "").split()
        times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if times[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.kept and r.base_failed)


def test_symbol_filled_texts_are_rejected(spark):
    # Made-up junk: ordinary words that end in runs of symbols, with few repeats.
    common = (
        "the house garden water people light small river green under before winter summer table letter music paper doctor market "
        "school window street father mother sister brother morning evening yellow silver simple strong quick heavy story answer "
        "question number country mountain island forest village kitchen bridge station engine picture moment reason animal"
    ).split()
    text = lambda n: [RNG.choice(common) for _ in range(n)]
    junk = [" ".join(w + RNG.choice(["###", "$$$", "%%%", "***", "&&&"]) for w in text(100 + 20 * i)) for i in range(8)]
    texts = [" ".join(text(100 + 4 * i)) for i in range(100)]
    docs = frame(spark, texts + junk).withColumn("lang", F.lit("en"))
    rows = {r.doc_id: r for r in fertility.quality_verdicts(docs, fertility.pieces_path()).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert sum(rows[i].kept for i in range(100)) >= 97 and not any(rows[i].kept for i in range(100, 108))


def test_bpe_equals_tiktoken():
    vocabulary = byte_bpe.read_ranks(byte_bpe.ranks_path())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.RANKS_PATTERN, mergeable_ranks=vocabulary.whole, special_tokens={})
    letters = "ab cd'sΣσ İé \t\n\r\x1c\x85　中文🙂12²½.,!?'ll"
    for alphabet in (letters, "ab cd'sñ  \n12.,"):
        texts = ["".join(RNG.choice(alphabet) for _ in range(RNG.randrange(60))) for _ in range(500)] + ["", "a" * 3000]
        ids, ends = byte_bpe.Encoder(vocabulary).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t) for t in texts]


def test_bpe_round_trip(docs):
    vocabulary = byte_bpe.read_ranks(byte_bpe.ranks_path())
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_near_duplicates(spark):
    base = [prose(200) for _ in range(12)]
    edited = [" ".join("new" if k == 50 + i else w for k, w in enumerate(t.split())) for i, t in enumerate(base)]
    rows = near_duplicates.near_duplicate_classes(frame(spark, base + edited + [None, "", base[0]])).collect()
    want = {i: i % 12 for i in range(24)} | {24: 24, 25: 24, 26: 0}
    assert {r.doc_id: r.class_id for r in rows} == want


def test_documents_without_own_ids_are_kept(spark):
    texts = [prose(60) for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]] + [(None, "12 34"), (7, "56"), (None, texts[0]), (9, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and sorted(r.text for r in known.collect()) == sorted([*texts, texts[0], texts[0]])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, known, "").collect()]
    assert sorted(kept, key=str) == sorted([(9, texts[0])] + [(None, t) for t in texts[1:3]] + [(7, t) for t in texts[3:]], key=str)


def test_languages_and_spans(spark):
    one, two = "the house and the garden were quiet ", "das haus und der garten waren still "
    labelled = spark.createDataFrame([(one * 3, "en"), (two * 3, "de")] * 20, "text string, lang string")
    model = language_id.train(labelled.withColumn("text", F.concat("text", F.uuid())))
    texts = [one * 4, two * 4, one * 9 + two * 5, None, "12 34"]
    rows = {r.doc_id: r for r in language_id.identify_language(frame(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert [s.lang for s in rows[2].spans] == ["en", "de"] and rows[2].score < 1


def test_empty_input(empty):
    folder = os.environ["TOKENIZER_DIR"]
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert packing.pack_documents(empty, packing.word_vocabulary_path(folder)).count() == 0
    assert winnowing.compare_with_edits(empty).count() == 0
    assert personal_data.find_spans(empty).count() == 0
    assert line_templates.drop_boilerplate(empty).count() == 0
    assert sharding.interleaved_shards(empty, 4).count() == 0
    assert fertility.quality_verdicts(empty, fertility.pieces_path(folder)).count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert language_id.identify_language(empty, language_id.train(empty)).count() == 0
