"""How the rewrite rules behave on real messages.

Both reports run the real lexicon fold once per message while recording which
rules fired, then aggregate only the (few) firings per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.labels import binarize_label
from sentiflow.functions.rules import Rule
from sentiflow.functions.text import lowercase, rewrite_with_hits


def rule_hits(messages: DataFrame, lexicon: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Per lexicon rule: messages where it fired and occurrences it replaced.

    A rule fires in a message when, at its own turn in the lexicon sequence
    applied to the lower-cased text, it replaces at least one occurrence.
    Rules that never fire are reported with zeros.
    """
    fired = (messages.where(F.col(text_col).isNotNull())
             .select(F.inline(rewrite_with_hits(lowercase(text_col), rules)["hits"])))
    per_rule = (fired.groupBy("rule_key")
                .agg(F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("replacements")))
    rules_df = lexicon.select("kind", "rule_key").dropDuplicates(["rule_key"])
    return (rules_df.join(per_rule, "rule_key", "left")
            .select("kind", "rule_key",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("replacements", F.lit(0)).cast("bigint").alias("replacements")))


def emoticon_agreement(messages: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Rows per (emoticon tag, label): tag is happy, sad, both or none.

    The tag comes from the emoticon rules that actually fired while the full
    lexicon was applied, by their replacement word.
    """
    rows = (messages.where(F.col(text_col).isNotNull())
            .select(binarize_label("target").alias("label"),
                    rewrite_with_hits(lowercase(text_col), rules)["hits"].alias("hits"))
            .where(F.col("label").isNotNull()))

    def fired(word: str):
        return F.exists("hits", lambda h: (h["kind"] == "emoticon") & (h["replacement"] == word))

    tag = (F.when(fired("happy") & fired("sad"), F.lit("both"))
           .when(fired("happy"), F.lit("happy"))
           .when(fired("sad"), F.lit("sad"))
           .otherwise(F.lit("none")))
    return rows.select(tag.alias("tag"), "label").groupBy("tag", "label").agg(F.count(F.lit(1)).alias("n"))


def rule_hits_by_label(messages: DataFrame, lexicon: DataFrame, rules: list[Rule],
                       text_col: str = "text") -> DataFrame:
    """Per lexicon rule: positive and negative messages where it fired.

    Messages need text and a parsed label; the firing test is the one of
    ``rule_hits``. The positive share tells which rules carry sentiment;
    rules that never fire are reported with zeros and a null share.
    """
    labelled = (messages.where(F.col(text_col).isNotNull())
                .select(binarize_label("target").alias("label"),
                        rewrite_with_hits(lowercase(text_col), rules)["hits"].alias("hits"))
                .where(F.col("label").isNotNull()))
    fired = labelled.select("label", F.inline("hits"))
    per_rule = (fired.groupBy("rule_key")
                .agg(F.count(F.when(F.col("label") == 1, 1)).alias("positive_messages"),
                     F.count(F.when(F.col("label") == 0, 1)).alias("negative_messages")))
    rules_df = lexicon.select("kind", "rule_key").dropDuplicates(["rule_key"])
    pos = F.coalesce("positive_messages", F.lit(0)).cast("bigint")
    neg = F.coalesce("negative_messages", F.lit(0)).cast("bigint")
    return (rules_df.join(per_rule, "rule_key", "left")
            .select("kind", "rule_key", pos.alias("positive_messages"), neg.alias("negative_messages"),
                    F.when(pos + neg > 0, pos / (pos + neg)).alias("positive_share")))
