"""Quality rules from how well a public tokenizer fits a text.

A vocabulary learned from ordinary text covers ordinary text with long and
varied tokens. Junk shows in three figures: few characters per token, many byte
tokens (characters that the vocabulary lacks), and tokens that repeat too much or
too little. What is ordinary differs between languages, so each language gets its
own bands, from the quartiles of its documents. Longer texts repeat more tokens, so
how varied tokens are is judged against texts of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import Encoder
from revlens.llm.tables import stored
from revlens.llm.words import Words, find_words, slices

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document is rejected beyond this many interquartile ranges from its language's quartiles.
BAND_WIDTH = 4.0
#: The same for tokens that repeat too much for the length of the text, as in texts full of symbols.
REPETITION_WIDTH = 1.5
#: The least interquartile range assumed, so that a very even language doesn't reject small deviations.
LEAST_RANGE = {"chars_per_token": 0.2, "byte_share": 0.01, "entropy": 0.03, "evenness": 0.02}
#: The spread of entropy between texts of one length shrinks with about this power of their tokens.
LENGTH_POWER = 0.25
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double"
)


class WordPieces(Encoder):
    """Tokens of single words from a SentencePiece model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.memory = 500_000
        self._forget()

    def _chunks(self, texts: pa.Array) -> Words:
        return find_words(texts)

    def _tokenise(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode([c.decode() for c in chunks], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths


def repeated_words(words: Words, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Whether each word lies in a window that occurs at least twice in its document."""
    grams, inside = words.grams(window)
    starts = np.flatnonzero(inside)
    codes = words.doc()[starts].astype(np.uint64) << np.uint64(48) | grams[starts] >> np.uint64(16)
    _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
    twice = starts[times[which] > 1]
    edges = np.bincount(twice, minlength=len(words.hash) + 1) - np.bincount(twice + window, minlength=len(words.hash) + 1)
    return np.cumsum(edges)[: len(words.hash)] > 0


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPieces(model)
        for batch in slices(batches):
            texts, n = batch.column("text"), len(batch)
            words = find_words(texts)
            doc, sizes = words.doc(), np.diff(words.first)
            opens = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            word_chars = np.bincount(doc, opens[words.end] - opens[words.start], n)
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])[words.offsets]
            repeats = np.bincount(doc, repeated_words(words), n)
            ids, offsets = encoder.encode(texts)
            tokens = np.diff(offsets)
            owner = np.repeat(np.arange(n), tokens)
            codes, times = np.unique(owner.astype(np.int64) << 32 | ids, return_counts=True)
            share = times / np.maximum(tokens, 1)[codes >> 32]
            entropy = -np.bincount(codes >> 32, share * np.log(share), n) / np.log(np.maximum(tokens, 2))
            byte_share = np.bincount(owner, encoder.is_byte[ids], n) / np.maximum(tokens, 1)
            lines = [_duplicate_lines(t) for t in texts.to_pylist()]
            whole = [sizes, word_chars, np.diff(symbols), lines, repeats, tokens]
            columns = [*(pa.array(np.asarray(c, np.int64)) for c in whole), *map(pa.array, (word_chars / np.maximum(tokens, 1), byte_share, entropy))]
            names = [c.split()[0] for c in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], names)

    return run


def pieces_path(folder: str | None = None) -> str:
    """The SentencePiece model with byte fallback in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_verdicts(documents: DataFrame, model_path: str, language: Column | None = None) -> DataFrame:
    """Measure every whole text and judge it against the bands of its language.

    Returns one row per input row: ``doc_id``, the measures, ``base_failed`` and
    ``kept``. ``language`` is the ``lang`` column unless another is given;
    documents without one share bands. ``base_failed`` marks texts of under 20
    words and texts with over 30 % of their words in repeated windows of eight
    words; these are rejected and don't shape the bands. Null and empty texts
    have no words, so they are rejected. ``entropy`` is that of the text's
    tokens as a share of the greatest possible for their number.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    language = F.coalesce(F.col("lang") if language is None else language, F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), language.alias("lang"), "text")
    rows = rows.mapInArrow(_measure(model), MEASURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "quality_measures")
    ordinary, length = rows.where("NOT base_failed"), F.log(F.greatest("n_tokens", F.lit(1)))
    slope = F.coalesce(F.regr_slope("entropy", length), F.lit(0.0))
    trend = ordinary.groupBy("lang").agg(slope.alias("_slope"), (F.avg("entropy") - slope * F.avg(length)).alias("_level"))
    evenness = (F.col("entropy") - F.col("_level") - F.col("_slope") * length) * F.pow("n_tokens", F.lit(LENGTH_POWER))
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 10_000).alias(f"_{m}") for m in LEAST_RANGE]
    bands = ordinary.join(F.broadcast(trend), "lang").withColumn("evenness", evenness).groupBy("lang").agg(*quartiles)
    rows = rows.join(F.broadcast(trend.join(bands, "lang")), "lang", "left").withColumn("evenness", evenness)
    low, high = {}, {}
    for m, least in LEAST_RANGE.items():
        quarter, three = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        spread = F.greatest(three - quarter, F.lit(least))
        low[m] = F.col(m) >= quarter - (REPETITION_WIDTH if m == "evenness" else BAND_WIDTH) * spread
        high[m] = F.col(m) <= three + BAND_WIDTH * spread
    fits = low["chars_per_token"] & high["chars_per_token"] & high["byte_share"] & low["entropy"] & high["entropy"] & low["evenness"]
    rows = rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
    return rows.drop("evenness", "_slope", "_level", *[f"_{m}" for m in LEAST_RANGE])
