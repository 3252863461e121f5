"""Language labels against a plain Viterbi search, odd scripts, and the memory that long texts take."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import language_id

RNG = np.random.default_rng(3)


def plain_viterbi(scores: np.ndarray, penalty: float) -> float:
    """The highest total of any sequence of labels."""
    total = np.zeros(scores.shape[1])
    for row in scores:
        total = np.maximum(total, total.max() - penalty) + row
    return total.max()


def value(path: np.ndarray, scores: np.ndarray, penalty: float) -> float:
    return scores[np.arange(len(path)), path].sum() - penalty * (path[1:] != path[:-1]).sum()


@pytest.mark.parametrize("languages", [1, 4, 200])
def test_paths_are_best(languages, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK_SCORES", 7 * languages)
    first = np.array([0, 0, 60, 61, 100])
    scores = -RNG.exponential(3, (100, languages))
    path = language_id.best_path(scores, first, 4.0)
    for a, b in zip(first, first[1:]):
        long = language_id._long_path(b - a, lambda own, a=a, b=b: scores[a:b][own], languages, 4.0)
        for found in (path[a:b], long):
            assert value(found, scores[a:b], 4.0) == pytest.approx(plain_viterbi(scores[a:b], 4.0) if b > a else 0)


def test_sums_do_not_depend_on_blocks(monkeypatch):
    words = language_id.find_words(pa.array(["a bcd " * 9, None, "x" * 50, " ünï 汉字 "]), hashed=False)
    scores = RNG.normal(size=(1 << 16, 3)).astype(np.float32)
    whole = language_id._word_sums(scores, words.data, words.start, words.end)
    monkeypatch.setattr(language_id, "_BLOCK_SCORES", 21)
    assert np.allclose(whole, language_id._word_sums(scores, words.data, words.start, words.end), atol=1e-4)


def test_letters_of_any_script_get_a_learned_language(spark):
    labelled = spark.createDataFrame([(f"the house {i} and the garden", "en") for i in range(30)] + [(f"дом {i} и сад", "ru") for i in range(9)], "text string, lang string")
    model = language_id.train(labelled)
    texts = ["ދިވެހި", "ｆｕｌｌ ｗｉｄｔｈ", "𝒎𝒂𝒕𝒉", "ⵜⴰⵎⴰ", "ܣܘܪܝܝܐ", "the garden", "сад", "—“”… 12 🙂", None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, model).collect()}
    assert all(got[i] in ("en", "ru") for i in range(5))
    assert [got[i] for i in range(5, 10)] == ["en", "ru", "und", "und", "und"]


def test_a_long_text_in_many_languages_takes_little_memory():
    code = """
import resource
import numpy as np, pyarrow as pa
from revlens.llm import language_id as li
languages = [f"l{i}" for i in range(50)]
model = li.LanguageModel(languages, np.zeros((1 << 16, 50), np.float32), np.ones((len(li._letter_scripts()[0]) + 1, 50), bool))
batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["considerable " * 500_000])], ["doc_id", "text"])
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
(out,) = li._identify(model, 12.0, ())(iter([batch]))
assert out.column("spans")[0].as_py() == [{"first_word": 0, "words": 500_000, "lang": "l0"}]
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)
"""
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(run.stdout.split()[-1]) < 400_000  # kilobytes; the text has 6.5 MB
