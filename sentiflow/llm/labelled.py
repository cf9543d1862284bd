"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int) -> DataFrame:
    """(text, label) of at most ``rows_per_class`` documents of each class 0 and 1.

    Rows are taken in the order of a hash of doc_id, so a rerun takes the
    same ones. ``usable`` is a condition on the labels table; rows without
    doc_id or label are left out.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    order = F.xxhash64("labelled_id", F.lit(11))
    picked = known.where("label = 0").orderBy(order).limit(rows_per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(rows_per_class))
    # at most 2 * rows_per_class rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
