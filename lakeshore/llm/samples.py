"""Bounded samples of labelled documents, from which classifiers are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most about ``most`` documents (doc_id, text, label) that have a label.

    The ids with the smallest checksums are taken, so every run takes the same ones.  Rows without
    an id, text or label don't count; of an id's several labels the smallest does.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    picked = known.orderBy(F.crc32(F.col("doc_id").cast("string")), "doc_id").limit(most)
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
