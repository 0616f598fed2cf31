"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of ``docs``; the last returns a row for each placed piece of a document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm.common import read_table
from reqlens.llm.jobs import pack_documents
from reqlens.llm.language_id import UNKNOWN, fit_languages, identify_language
from reqlens.llm.near_duplicates import drop_near_duplicates
from reqlens.llm.quality import fit_quality, judge_quality
from reqlens.llm.span_dedup import remove_repeated_spans

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no single language fits."""
    network = fit_languages(docs)
    found = identify_language(F.col("text"), network)
    return docs.where((found["language"] != UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier trained on ``labels``."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(judge_quality(F.col("text"), model)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without text go."""
    cut = remove_repeated_spans(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).where("n_chars > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Stage results are written to a new folder below the session's checkpoint folder, or
    below its warehouse if it has none.
    """
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
