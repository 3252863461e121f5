"""A text corpus from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns documents again (the last
one: the packed pieces). ``run`` writes every stage's result below the session's
shared folder and hands the written table to the next stage, so a lost executor
never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import language_id, line_templates, near_duplicates, packing, personal_data
from revlens.llm.queries import read_documents
from revlens.llm.tables import stored

#: A document stays if at least this share of its letters is in its main language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and documents that no language makes up half of."""
    others = [c for c in docs.columns if c != "doc_id"]
    found = language_id.identify_language(docs, language_id.train(docs), also=others)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    kept = line_templates.drop_boilerplate(docs, also=["lang", "source"])
    return _documents(kept, F.col("kept_text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id; ids may be null or shared."""
    first = near_duplicates.first_of_each_class(docs).select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"))
    first = stored(first, "first_documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_node"))
    kept = docs.withColumn("_digest", near_duplicates.text_digest()).join(first, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_spans(docs, also=["lang", "source"])
    return _documents(found, personal_data.mask())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, packing.word_vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def _documents(rows: DataFrame, text) -> DataFrame:
    rows = rows.select("doc_id", text.alias("text"), "lang", "source")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
