"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces by the vocabulary's pattern. Within a piece, the
pair of neighbouring tokens with the lowest rank merges first, the leftmost one
on ties. A segment tree over the piece's byte positions holds that minimum at
its root; a merge changes three leaves (the merged token, the token it
swallowed, and the live neighbour on the left), so it costs a logarithmic number
of point updates. Trees of many distinct pieces of like length are kept as the
rows of one NumPy matrix and advance together.

Prose repeats its words, so each distinct chunk of a text (a word with the space
before it) is encoded once and then looked up.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import Words, find_words, slices, text_buffers, whole_texts

#: The split pattern that the published rank files are made for.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern of the lower-case vocabulary with word ends.
WORDS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: White space beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_NONE = np.iinfo(np.int64).max
MEMORY_CHUNKS = 1_500_000


@dataclass(eq=False)
class Vocabulary:
    """Symbols, ranked pairs and the splitting rule of a byte-level BPE vocabulary."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    pattern: str
    by_words: bool = False
    whole: dict[bytes, int] = field(default_factory=dict)
    tokens: dict[int, bytes] = field(default_factory=dict)


def _vocabulary(pairs: list[tuple[int, int, int, int]], **rest) -> Vocabulary:
    """``pairs`` holds (left id, right id, rank, merged id)."""
    table = np.array(pairs, np.int64).reshape(-1, 4)
    keys = table[:, 0] << 32 | table[:, 1]
    order = np.argsort(keys)
    return Vocabulary(pairs=keys[order], ranks=table[order, 2], merged=table[np.argsort(table[:, 2]), 3], **rest)


def read_ranks(path: str) -> Vocabulary:
    """Read a rank file: base64 token bytes and rank per line; a token's rank is its id."""
    with open(path, "rb") as lines:
        whole = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    found = [
        (whole[token[:cut]], whole[token[cut:]], rank, rank)
        for token, rank in whole.items()
        for cut in range(1, len(token))
        if token[:cut] in whole and token[cut:] in whole
    ]
    ids = np.array([whole[bytes([b])] for b in range(256)], np.int64)
    vocabulary = _vocabulary(found, byte_ids=ids, last_byte_ids=ids, pattern=RANKS_PATTERN, whole=whole)
    vocabulary.merged = np.arange(max(whole.values()) + 1)
    vocabulary.tokens = {rank: token for token, rank in whole.items()}
    return vocabulary


def _byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]


def read_word_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer JSON whose words are lower-cased and end in ``</w>``."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, end = model["vocab"], model["end_of_word_suffix"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    pairs = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]
    letters = _byte_characters()
    return _vocabulary(
        pairs,
        byte_ids=np.array([ids[c] for c in letters], np.int64),
        last_byte_ids=np.array([ids[c + end] for c in letters], np.int64),
        pattern=WORDS_PATTERN,
        by_words=True,
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The positions of all items of runs that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def merge_pairs(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Merge the rows of a matrix of symbol ids, padded with -1 to a power of two; -1 marks swallowed positions."""
    rows, size = ids.shape
    bits = size.bit_length() - 1
    following = np.tile(np.arange(1, size + 1), (rows, 1))
    before = np.tile(np.arange(-1, size - 1), (rows, 1))
    tree = np.full((rows, 2 * size), _NONE)

    def packed(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of a pair in one number, so that the least is the leftmost of the lowest rank."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        known = (left >= 0) & (right >= 0) & (vocabulary.pairs[place] == keys)
        return np.where(known, vocabulary.ranks[place] << 32 | at, _NONE)

    tree[:, size : 2 * size - 1] = packed(ids[:, :-1], ids[:, 1:], np.arange(size - 1))
    for level in range(bits - 1, -1, -1):
        low, high = 1 << level, 2 << level
        tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])

    flat = tree.reshape(-1)

    def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
        base, node = row * (2 * size), at + size
        flat[base + node] = value
        for _ in range(bits):
            value = np.minimum(value, flat[base + (node ^ 1)])
            node = node >> 1
            flat[base + node] = value

    live = np.flatnonzero(tree[:, 1] != _NONE)
    while len(live):
        best = tree[live, 1]
        at, gone = best & 0xFFFFFFFF, following[live, best & 0xFFFFFFFF]
        ids[live, at] = vocabulary.merged[best >> 32]
        ids[live, gone] = -1
        after = following[live, gone]
        following[live, at] = after
        inner = after < size
        before[live[inner], after[inner]] = at[inner]
        put(live, gone, _NONE)
        right = np.where(inner, ids[live, np.minimum(after, size - 1)], -1)
        put(live, at, packed(ids[live, at], right, at))
        left = before[live, at]
        has = left >= 0
        put(live[has], left[has], packed(ids[live[has], left[has]], ids[live[has], at[has]], left[has]))
        live = live[tree[live, 1] != _NONE]
    return ids


def encode_pieces(vocabulary: Vocabulary, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(lengths) - lengths
    symbols = vocabulary.byte_ids[data]
    last = (starts + lengths - 1)[lengths > 0]
    symbols[last] = vocabulary.last_byte_ids[data[last]]
    if vocabulary.whole:
        known = np.fromiter((vocabulary.whole.get(p, -1) for p in pieces), np.int64, len(pieces))
        done = known >= 0
        symbols[_spread(lengths[done], starts[done])] = -1
        symbols[starts[done]] = known[done]
    else:
        done = np.zeros(len(pieces), bool)
    bits = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for size in np.unique(bits[(lengths > 1) & ~done]):
        group = np.flatnonzero((bits == size) & (lengths > 1) & ~done)
        step = max(1, (1 << 18) >> int(size))
        for some in np.split(group, range(step, len(group), step)):
            own = np.arange(1 << size) < lengths[some, None]
            cells = np.where(own, starts[some, None] + np.arange(1 << size), 0)
            merged = merge_pairs(vocabulary, np.where(own, symbols[cells], -1))
            symbols[cells[own]] = merged[own]
    kept = symbols >= 0
    before = np.concatenate([[0], np.cumsum(kept)])
    return symbols[kept].astype(np.int32), before[starts + lengths] - before[starts]


class Encoder:
    """Encodes string columns and remembers the chunks it has met (a bounded number)."""

    def __init__(self, vocabulary: Vocabulary, memory: int = MEMORY_CHUNKS):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.pattern + r"|\n" * vocabulary.by_words)
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.ids = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _pieces(self, chunks: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The pieces of all chunks in a row, and how many each chunk has."""
        if not self.vocabulary.by_words:
            found = [self.pattern.findall(chunk.decode()) for chunk in chunks]
            return [*chain.from_iterable(found)], np.fromiter(map(len, found), np.int64, len(found))
        text = unicodedata.normalize("NFC", b"\n".join(chunks).decode())
        text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        pieces = self.pattern.findall(text)
        ends = np.array([i for i, piece in enumerate(pieces) if piece == "\n"] + [len(pieces)])
        return [p for p in pieces if p != "\n"], np.diff(ends, prepend=-1) - 1

    def _tokenise(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row, and how many each chunk has."""
        pieces, counts = self._pieces(chunks)
        distinct: dict[str, int] = {}
        use = np.fromiter((distinct.setdefault(p, len(distinct)) for p in pieces), np.int64, len(pieces))
        ids, lengths = encode_pieces(self.vocabulary, [p.encode() for p in distinct])
        starts = np.cumsum(lengths) - lengths
        return ids[_spread(lengths[use], starts[use])], np.diff(_offsets(lengths[use])[_offsets(counts)])

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        ids, lengths = self._tokenise(chunks)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.starts = np.insert(self.starts, place, _offsets(lengths)[:-1] + len(self.ids))
        self.lengths = np.insert(self.lengths, place, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets of each text's ids."""
        words = self._chunks(texts)
        if len(self.known) > self.memory:
            self._forget()
        hashes, first, use = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = first[self.known[place] != hashes] if len(self.known) else first
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)
            self._learn(words.hash[new], [data[a:b] for a, b in spans])
        if not len(self.known):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        use = np.searchsorted(self.known, hashes)[use]
        lengths = self.lengths[use]
        return self.ids[_spread(lengths, self.starts[use])], _offsets(lengths)[words.first]

    def _chunks(self, texts: pa.Array) -> Words:
        """Words, with the white space before them where the vocabulary keeps it.

        A word that ends in white space beyond ASCII could share a piece with
        the space after it; such texts stay whole.
        """
        if self.vocabulary.by_words:
            return find_words(texts)
        data, offsets = text_buffers(texts)
        if not _WIDE_SPACE.search(data.tobytes()):
            return find_words(texts, gaps=True)
        return whole_texts(texts)


@lru_cache(maxsize=2)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """One encoder per vocabulary and worker process, so that later tasks find earlier tasks' chunks."""
    return Encoder(vocabulary)


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids array<int>``.

    One row per input row, repeated ids included. Null and empty texts have no
    tokens. The strings of special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``decoded binary``, the bytes that each row's ``ids`` stand for."""
    tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens, default=-1) + 1)]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, lengths = shared.value
        starts = np.cumsum(lengths) - lengths
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lists = batch.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = _offsets(lengths[ids])
                cuts = _offsets(lists.value_lengths().to_numpy(zero_copy_only=False))
                out = data[_spread(lengths[ids], starts[ids])]
                offsets = pa.py_buffer(ends[cuts].astype(np.int64))
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, offsets, pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*batch.columns, binary.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
