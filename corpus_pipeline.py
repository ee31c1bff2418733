"""From raw documents to training sequences: each stage works on all that the one before it kept.

A stage takes (spark, docs, data_dir), where ``docs`` has the columns of the ``documents`` table, and returns a
DataFrame. :func:`run` writes each result to the session's shared folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm import decontaminate, language, ngram_join, packing, secret_scan
from stockpulse.llm.storage import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language that the documents name."""
    return language.without_rejected(docs, language.fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return ngram_join.one_per_class(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, re-parameterised ones included."""
    return decontaminate.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.redacted(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, packing.word_tokenizer())


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("secrets", no_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
