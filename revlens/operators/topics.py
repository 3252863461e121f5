"""Topics hidden in short texts, by non-negative factorisation.

Every text is a bag of words, weighted by how rare they are. The factorisation
explains all bags at once as mixtures of a few topics, each a weighted bag itself.
Words are hashed to a fixed number of features, so the topics are a small matrix
however many different words there are. One pass over the texts improves it: each
task finds the best mixture for its texts under the current topics and adds up what
they say about the topics; only those sums travel. A text belongs to the topic with
the largest part in its mixture.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revlens.functions.text import normalize_text
from revlens.sources.tables import written

TOPICS = 10
FEATURES = 1 << 16
PASSES = 12
#: Steps towards a text's mixture under given topics.
STEPS = 10
LEADING_TERMS = 10
_TINY = 1e-12


@dataclass
class TopicModel:
    """``loadings[topic, feature]``, each topic of length 1, and the rarity weight of each feature."""

    loadings: np.ndarray
    rarity: np.ndarray


def text_words(df: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    """``id, words``: the different words of each text in order, without stop words; texts without any are left out."""
    words = F.filter(F.split(normalize_text(text_col), " "), lambda w: (w != "") & ~w.isin(*stop_words))
    rows = df.select(id_col, F.array_sort(F.array_distinct(words)).alias("words"))
    return rows.where(F.size("words") > 0)


def _features():
    return F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")).alias("features")


def _mixtures(model: TopicModel, features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The mixture of each text (a column each), and the owner, feature and value of every word."""
    flat, sizes = features.flatten().to_numpy(), features.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    value = model.rarity[flat]
    value = value / np.sqrt(np.add.reduceat(value**2, first))[owner]
    seen = np.add.reduceat(model.loadings[:, flat] * value, first, axis=1)
    alike = model.loadings @ model.loadings.T
    parts = np.full(seen.shape, 0.1)
    for _ in range(STEPS):
        parts *= seen / np.maximum(np.einsum("jk,kn->jn", alike, parts), _TINY)
    return parts, owner, flat, value


def _sums(model: TopicModel):
    """What a partition's texts say about the topics: sums by (topic, feature), then by pair of topics."""
    topics = len(model.loadings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = np.zeros((topics, FEATURES)), np.zeros((topics, topics))
        for batch in batches:
            if len(batch):
                parts, owner, flat, value = _mixtures(model, batch.column("features"))
                times = batch.column("times").to_numpy()
                for topic in range(topics):
                    words[topic] += np.bincount(flat, (parts[topic] * times)[owner] * value, FEATURES)
                pairs += (parts * times) @ parts.T
        sums = np.concatenate([words.reshape(-1), pairs.reshape(-1)])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "total"])

    return run


def fit(texts: DataFrame, topics: int = TOPICS, passes: int = PASSES, seed: int = 1) -> TopicModel:
    """Find ``topics`` topics in the output of :func:`text_words`.

    Equal bags of words are merged and written; each pass reads those. The Spark driver holds one number per topic and feature.
    """
    bags = written(texts.select(_features()).groupBy("features").agg(F.count(F.lit(1)).alias("times")), "word_bags")
    counts = bags.select(F.explode("features").alias("feature"), "times").groupBy("feature").agg(F.sum("times").alias("texts"))
    held = np.zeros(FEATURES)
    for row in counts.collect():  # one row per feature at most
        held[row.feature] = row.texts
    rarity = np.log((1 + bags.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]) / (1 + held)) + 1
    model = TopicModel(np.random.default_rng(seed).random((topics, FEATURES)) ** 4 + 1e-3, rarity)
    for _ in range(passes):
        sums = bags.mapInArrow(_sums(model), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros(topics * (FEATURES + topics))
        total[sums["cell"]] = sums["total"]
        words, pairs = total[: topics * FEATURES].reshape(topics, -1), total[topics * FEATURES :].reshape(topics, -1)
        loadings = model.loadings * words / np.maximum(pairs @ model.loadings, _TINY)
        loadings = np.maximum(loadings, _TINY)
        model = TopicModel(loadings / np.linalg.norm(loadings, axis=1, keepdims=True), rarity)
    return model


def assign_topics(texts: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``topic``, from 1, to the output of :func:`text_words`; equal words give equal topics."""
    columns = texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _mixtures(model, batch.column("features"))[0] if len(batch) else np.zeros((1, 0))
            topic = pa.array(parts.round(9).argmax(axis=0) + 1, pa.int32())
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), topic], [*columns, "topic"])

    schema = StructType([*texts.schema.fields, StructField("topic", IntegerType())])
    return texts.select("*", _features()).mapInArrow(run, schema)


def leading_terms(assigned: DataFrame, k: int = LEADING_TERMS) -> DataFrame:
    """Per topic: its number of texts and the ``k`` words that are both frequent in it and rare elsewhere."""
    counts = assigned.select("topic", F.explode("words").alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    everywhere = counts.groupBy("term").agg(F.sum("n").alias("all"))
    scored = counts.join(everywhere, "term").withColumn("score", F.col("n") * F.col("n") / F.col("all"))
    order = Window.partitionBy("topic").orderBy(F.col("score").desc(), "term")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    terms = best.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_terms"))
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
    return sizes.join(terms, "topic").select("topic", "reviews", F.col("_terms.term").alias("terms"))
