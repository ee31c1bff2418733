"""N-gram Jaccard join: documents whose sets of word n-grams are similar, by MinHash banding and exact checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.near import near_duplicates, signed_units, whole_documents
from stockpulse.llm.storage import stored, table

WORDS = 5
SIMILARITY = 0.8
#: A pair at 0.8 shares no band with probability (1 - 0.8^5)^24 = 7e-5.
BANDS, BAND_ROWS = 24, 5


def similar_documents(docs: DataFrame, n: int = WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    ``class_id`` is the smallest doc_id of the documents that are linked to each other, directly or through others;
    ``n_links`` counts the other documents whose n-gram sets have a Jaccard similarity of ``threshold`` or more.
    Texts are compared by their words, without case. A null, empty or wordless text is alone in its class, and so is a
    null doc_id. A text of fewer than ``n`` words has one gram. Rows that repeat count as copies of each other. Other
    columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    units = stored(signed_units(docs, whole_documents, n, BANDS, BAND_ROWS, least_words=1))
    found = stored(near_duplicates(docs, units, n, threshold))
    named = found.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    found = found.join(stored(named), "class").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("links").alias("n_links")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_per_class(docs: DataFrame, n: int = WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each class; rows that repeat both id and text become one."""
    first = similar_documents(docs, n, threshold).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of similar documents in the ``documents`` table."""
    return similar_documents(table(spark, data_dir, "documents"))
