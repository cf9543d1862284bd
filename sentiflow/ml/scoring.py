"""Scoring messages with a saved embedding and classifiers, on tables and
streams alike: clean, tokenize, embed and classify in one narrow plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import TextRules
from sentiflow.ml import models as M


def with_tokens(df: DataFrame, rules: TextRules, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Cleaned, twice stop-filtered tokens of each message.

    A message that cleans to nothing has one token, the empty one; null text
    counts as empty.
    """
    return df.withColumn(out, rules.filtered_tokens(F.coalesce(text_col, F.lit(""))))


def score_messages(df: DataFrame, rules: TextRules, embedding, classifiers: dict[str, object],
                   text_col: str = "text") -> DataFrame:
    """Score each row with every given classifier in one pass.

    Adds ``prediction_<kind>`` and ``score_<kind>`` per classifier. The text
    is cleaned and embedded once; each classifier appends its columns to the
    same rows, so no shuffle takes place and streams can be scored too.
    """
    out = M.embed(embedding, with_tokens(df, rules, text_col))
    for kind, model in classifiers.items():
        scored = M.predict(kind, model, out)
        out = (scored.withColumnRenamed("prediction", f"prediction_{kind}")
               .withColumnRenamed("score", f"score_{kind}"))
    return out.drop("tokens", "features")


def long_form(scored: DataFrame, keys: list[str], kinds: list[str]) -> DataFrame:
    """One row per key and model from the side-by-side prediction columns."""
    entries = [F.struct(F.lit(k).alias("model"), F.col(f"prediction_{k}").alias("prediction"),
                        F.col(f"score_{k}").alias("score")) for k in kinds]
    return (scored.select(*keys, F.explode(F.array(*entries)).alias("m"))
            .select(*keys, "m.model", "m.prediction", "m.score"))
