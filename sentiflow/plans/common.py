"""Shared inputs for the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import TextRules, text_rules

__all__ = ["TextRules", "text_rules", "with_result", "valid_messages"]


def with_result(df: DataFrame, result: Column, key: str = "msg_id", text: str = "text") -> DataFrame:
    return df.select(key, text, result.alias("result"))


def valid_messages(corpus: DataFrame) -> DataFrame:
    """Corpus rows with non-null text (repeats kept)."""
    return corpus.where(F.col("text").isNotNull())
