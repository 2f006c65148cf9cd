"""Prepare a document table for language-model training, one written stage after the other.

Each stage takes the documents that its predecessor kept.  All but the last
return documents with their original columns; the last lays them out as
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coachline.llm import language, near_duplicates, packing, passages, quality
from coachline.llm.tables import read
from coachline.session import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.in_known_language(docs, language.train(docs.filter(~language.held_out())))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.of_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    return passages.without_passages(docs, read(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all that is left in sequences of equal size."""
    return packing.pack_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
