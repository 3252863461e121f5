"""One job per corpus operator, each taking ``(spark, data_dir)`` and covering the whole ``documents`` table.

Operators return texts, ids and spans; the jobs reduce them to sizes and
digests, so that results of two runs can be compared by their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import (
    byte_bpe,
    fertility,
    fill_in_middle,
    filter_audit,
    language_id,
    line_templates,
    near_duplicates,
    packing,
    personal_data,
    sharding,
    source_mixing,
    substring_dedup,
    winnowing,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece with its place."""
    return packing.pack_documents(read_documents(spark, data_dir), packing.word_vocabulary_path())


def interleave_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards with the corpus's mixture of sources and near equal row counts."""
    rows = sharding.interleaved_shards(read_documents(spark, data_dir), shards=40)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def encode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again: token counts and digests of ids and text."""
    vocabulary = byte_bpe.read_ranks(byte_bpe.ranks_path())
    encoded = byte_bpe.encode_documents(read_documents(spark, data_dir), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier in the corpus: word counts and a digest of what is left."""
    rows = substring_dedup.remove_repeats(read_documents(spark, data_dir))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are near copies of each other: each document's class and the size of the class."""
    return near_duplicates.near_duplicate_classes(read_documents(spark, data_dir))


def _held_out(doc_id: str = "doc_id") -> Column:
    """Every third document, by the checksum of its id, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from two thirds of the labelled documents and predict that of every document."""
    documents = read_documents(spark, data_dir)
    model = language_id.train(documents.where(~_held_out()))
    rows = language_id.identify_language(documents, model)
    return rows.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def tokenizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words, repeats and fit to a public tokenizer."""
    return fertility.quality_verdicts(read_documents(spark, data_dir), fertility.pieces_path())


def winnow_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, with their likeness and that to the next document."""
    rows = winnowing.compare_with_edits(read_documents(spark, data_dir))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def drop_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines from all documents: what is left of each text and how many lines went."""
    return line_templates.drop_boilerplate(read_documents(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents: counts by kind and spans; ``spans`` adds those found by learned patterns."""
    rows = personal_data.find_spans(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: ~s["learned"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources, weighted 5, 2, 1 in turn by name, to as many words as the corpus has: the words taken of every document."""
    documents = read_documents(spark, data_dir)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.row_number().over(by_name) - 1) % 3 + 1)
    return source_mixing.words_taken(documents, documents.select("source").distinct().withColumn("weight", weight))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application, and how many good documents that costs."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    rows = filter_audit.failures(read_documents(spark, data_dir), filter_audit.text_rules(), "E", labels)
    return filter_audit.audit(rows, "ABCDE")


def move_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all texts for fill-in-the-middle training: form, part lengths, and digests of output and restored text."""
    return fill_in_middle.digests(read_documents(spark, data_dir))
