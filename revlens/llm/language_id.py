"""Language identification with spans for mixed-language texts.

Each word gets a score per language from its byte 4-grams. The script of its
letters narrows the languages first. A Viterbi search then labels the words of a
text with the sequence of languages of the highest total score, where every
change of language costs a penalty; so a foreign name doesn't break a sentence,
but a quoted paragraph becomes a span of its own. The text's language is that of
most of its letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from unicodedata import category, name

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.tables import share_of
from revlens.llm.words import Words, find_words, slices

UNKNOWN = "und"
#: The model learns from about this many labelled documents per language at most, chosen by a hash of their text.
TRAINING_DOCUMENTS = 5_000
SWITCH_PENALTY = 12.0
#: One word's evidence between two languages is at most this.
WORD_LIMIT = 8.0
_GRAM_BITS = 16

#: Texts are handled in slices of this many bytes. A longer text passes in blocks of as many, so scores never take more memory.
_SLICE_BYTES = 1 << 20
#: Gram scores looked up at once: bytes times languages.
_BLOCK_SCORES = 1 << 21
_LAST_LETTER = 0x33480
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@cache
def _letter_scripts() -> tuple[list[str], np.ndarray]:
    """Names of scripts, and the script of each code point as a number; 0 if it is no letter.

    A script is the first word of its letters' Unicode names, such as LATIN, CJK or THAANA.
    """
    letters = [c for c in range(_LAST_LETTER) if category(chr(c))[0] == "L"]
    first = [name(chr(c), "OTHER").split(" ")[0].split("-")[0] for c in letters]
    scripts = sorted(set(first))
    codes = {script: code for code, script in enumerate(scripts, 1)}
    table = np.zeros(_LAST_LETTER, np.uint16)
    table[letters] = [codes[script] for script in first]
    return scripts, table


@dataclass
class LanguageModel:
    """``scores[gram, language]`` are log probabilities; ``allowed[script, language]`` says who writes in a script."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _grams(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """The 4-grams of bytes that end at each position from ``start`` to ``end``; spaces stand in front of the data."""
    own = data[max(start - 3, 0) : end]
    low = _LOWER[np.concatenate([np.full(end - start + 3 - len(own), 32, np.uint8), own])]
    codes = ((low[:-3] * 31 + low[1:-2]) * 31 + low[2:-1]) * 31 + low[3:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - _GRAM_BITS)


def _word_sums(scores: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The summed scores of the grams that end in each word. Blocks of bytes may cut a word; its parts add up."""
    out = np.zeros((len(start), scores.shape[1]), np.float32)
    if not len(start):
        return out
    size = max(_BLOCK_SCORES // scores.shape[1], 1)
    for at in range(int(start[0]), int(end[-1]), size):
        to = min(at + size, int(end[-1]))
        sums = np.zeros((to - at + 1, scores.shape[1]))
        np.cumsum(scores[_grams(data, at, to)], axis=0, out=sums[1:])
        own = slice(np.searchsorted(end, at, "right"), np.searchsorted(start, to, "left"))
        out[own] += sums[np.minimum(end[own], to) - at] - sums[np.maximum(start[own], at) - at]
    return out


def _word_scripts(words: Words) -> np.ndarray:
    """The script of each word's letters, 0 if it has none. Scripts are rarely mixed in a word; the highest code stands for it."""
    if not len(words.start):
        return np.zeros(0, np.uint16)
    table, data = _letter_scripts()[1], words.data
    scripts = table[:128][np.minimum(data, 127)]
    scripts[data > 127] = 0
    for low, high, more in ((0xC2, 0xDF, 1), (0xE0, 0xEF, 2), (0xF0, 0xF4, 3)):
        at = np.flatnonzero((data >= low) & (data <= high))
        code = (data[at] & (0x3F >> more)).astype(np.int64)
        for step in range(1, more + 1):
            code = code << 6 | data[at + step] & 0x3F
        scripts[at] = table[np.minimum(code, _LAST_LETTER - 1)]
    return np.maximum.reduceat(np.append(scripts, 0), np.stack([words.start, words.end], 1).reshape(-1))[::2]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=_SLICE_BYTES):
        words = find_words(batch.column("text"), hashed=False)
        codes = _grams(words.data, 0, len(words.data))
        scripts = _word_scripts(words)
        labels = batch.column("lang").dictionary_encode()
        label = labels.indices.to_numpy(zero_copy_only=False)
        inside = np.repeat(scripts > 0, words.end - words.start)
        spots = np.flatnonzero(np.cumsum(np.bincount(words.start, minlength=len(codes) + 1) - np.bincount(words.end, minlength=len(codes) + 1))[:-1])
        byte_label = np.repeat(label, np.diff(words.offsets))[spots]
        keys, times = np.unique(byte_label[inside].astype(np.int64) << 32 | codes[spots][inside], return_counts=True)
        word_label = label[words.doc()]
        more, counts = np.unique(word_label.astype(np.int64) << 32 | (1 << _GRAM_BITS) + scripts, return_counts=True)
        keys, times = np.concatenate([keys, more]), np.concatenate([times, counts])
        lang = labels.dictionary.take(pa.array(keys >> 32))
        yield pa.RecordBatch.from_arrays([lang, pa.array(keys & 0xFFFFFFFF), pa.array(times)], ["lang", "feature", "times"])


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``, a pseudo-random choice of about ``documents`` per language at most."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_documents"))
    # One row per language, far smaller than the model itself, so broadcasting is safe.
    chosen = rows.join(F.broadcast(sizes), "lang").where(share_of("text") * F.col("_documents") < documents).select("text", "lang")
    counts = chosen.mapInArrow(_count_grams, "lang string, feature long, times long").groupBy("lang", "feature").agg(F.sum("times").alias("times"))
    found = counts.toPandas()  # at most one row per gram or script and language
    languages = sorted(found["lang"].unique())
    table = np.zeros(((1 << _GRAM_BITS) + len(_letter_scripts()[0]) + 1, len(languages)))
    table[found["feature"], np.searchsorted(languages, found["lang"])] = found["times"]
    grams, scripts = table[: 1 << _GRAM_BITS] + 0.5, table[1 << _GRAM_BITS :]
    allowed = scripts >= 0.01 * np.maximum(scripts[1:].sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True
    allowed[0] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def _advance(total: np.ndarray, scores: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One word further in some texts: the best totals per language, the best language so far, and who stays in its own."""
    best = total.argmax(axis=1)
    switched = total[np.arange(len(total)), best] - penalty
    stays = total >= switched[:, None]
    return np.where(stays, total, switched[:, None]) + scores, best, stays


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of all words; texts begin at ``first`` and advance side by side, the longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    came, stayed = np.zeros(len(scores), np.int32), np.zeros(scores.shape, bool)
    path = np.zeros(len(scores), np.int64)
    total = np.zeros((len(sizes), scores.shape[1]))
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), "left")
    for step in range(longest):
        n = live[step]
        at = starts[:n] + step
        total[:n], came[at], stayed[at] = _advance(total[:n], scores[at], penalty)
    label = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = live[step]
        at = starts[:n] + step
        path[at] = label[:n]
        label[:n] = np.where(stayed[at, label[:n]], label[:n], came[at])
    return path


def _long_path(words: int, score: Callable[[slice], np.ndarray], languages: int, penalty: float) -> np.ndarray:
    """``best_path`` for one long text, whose scores are computed block by block; a bit per word and language is kept."""
    path, stayed = np.zeros(words, np.int64), []
    total = np.zeros((1, languages))
    block = max(_BLOCK_SCORES // languages, 1)
    for start in range(0, words, block):
        scores = score(slice(start, start + block))
        stays = np.zeros(scores.shape, bool)
        for step in range(len(scores)):
            total, best, stays[step] = _advance(total, scores[step], penalty)
            path[start + step] = best[0]
        stayed.append(np.packbits(stays, axis=1))
    label = int(total.argmax())
    for at in range(words - 1, -1, -1):
        stays = stayed[at // block][at % block, label >> 3] >> (7 - label & 7) & 1
        path[at], label = label, label if stays else path[at]
    return path


def _identify(model: LanguageModel, penalty: float, also: Sequence[str]):
    span_type = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE_BYTES):
            words = find_words(batch.column("text"), hashed=False)
            scripts, doc = _word_scripts(words), words.doc()

            def score(own: slice) -> np.ndarray:
                scores = _word_sums(model.scores, words.data, words.start[own], words.end[own])
                scores = np.where(model.allowed[scripts[own]], scores, -np.inf)
                scores = np.maximum(scores - scores.max(axis=1, keepdims=True, initial=-1e9), -WORD_LIMIT)
                scores[scripts[own] == 0] = 0
                return scores

            if len(words.data) > _SLICE_BYTES:
                path = _long_path(len(words.start), score, len(model.languages), penalty)
            else:
                path = best_path(score(slice(None)), words.first, penalty)
            letters = np.where(scripts > 0, words.end - words.start, 0)
            weight = np.bincount(doc * len(model.languages) + path, letters, len(batch) * len(model.languages))
            weight = weight.reshape(len(batch), -1)
            total = weight.sum(axis=1)
            silent = total == 0
            label = np.where(silent, len(model.languages), weight.argmax(axis=1))
            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])
            opens = np.flatnonzero(new)
            lengths = np.diff(np.append(opens, len(path)))
            ends = np.searchsorted(opens, words.first).astype(np.int32)
            at = (opens - words.first[doc[opens]]).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(at), pa.array(lengths.astype(np.int32)), pa.array(names[path[opens]], pa.string())], fields=list(span_type.value_type))
            share = np.where(silent, 0.0, weight.max(axis=1) / np.maximum(total, 1))
            columns = [pa.array(names[label], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(ends), spans)]
            columns = [batch.column("doc_id"), *columns, *map(batch.column, also)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans", *also])

    return run


def identify_language(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, also: Sequence[str] = ()) -> DataFrame:
    """The language of every whole text, from its text alone.

    Returns one row per input row: ``doc_id, lang_pred, score, spans`` and the
    columns named in ``also``. ``score``
    is the share of the letters that lie in spans of that language; a span holds
    its first word, its number of words and its language. A text that is null or
    has no letters is ``und`` with score 0, as is every text if the model has
    learned no language. Letters of a script that no language was learned in fit
    all languages. Very long texts pass in blocks. Empty input gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c for c in also if c != "text"])
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, spans array<struct<first_word: int, words: int, lang: string>>")
    schema = StructType([*schema.fields, *(rows.schema[c] for c in also)])
    nothing = F.array().cast("array<struct<first_word: int, words: int, lang: string>>")
    unknown = ["doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("spans"), *also]
    if not model.languages:
        return rows.select(*unknown)
    known = rows.where(F.col("text").rlike(r"\p{L}")).mapInArrow(_identify(model, penalty, also), schema)
    silent = rows.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return known.union(silent.select(*unknown))
