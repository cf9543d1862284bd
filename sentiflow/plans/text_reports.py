"""Jobs that run the message cleaner, one step or all of it, over the export,
and report token statistics of the cleaned text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text as X
from sentiflow.functions.labels import binarize_label
from sentiflow.operators import lexicon_stats, prepare, tokens
from sentiflow.plans.common import text_rules, valid_messages, with_result
from sentiflow.sources import tables


def _corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.spread(tables.corpus(spark, base_dir))


def lowercase_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message lower-cased (Unicode, locale-independent); null stays null."""
    return with_result(_corpus(spark, base_dir), X.lowercase("text"))


def expand_contractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contraction rules applied to the text as given: can't becomes cannot."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.rewrite("text", rules.of_kind("contraction")))


def tag_emoticons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emoticon rules applied to the text as given: emoticons become happy or sad."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.rewrite("text", rules.of_kind("emoticon")))


def expand_slang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slang rules applied to the text as given: u becomes you, idk I don't know."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.rewrite("text", rules.of_kind("slang")))


def apply_lexicons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case, then contractions, emoticons and slang, in that order."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.apply_lexicons("text", rules.rules))


def remove_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens that are wholly a simple web address dropped."""
    return with_result(_corpus(spark, base_dir), X.remove_urls("text"))


def strip_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """ASCII punctuation except '-' and '@' turned into spaces."""
    return with_result(_corpus(spark, base_dir), X.strip_punctuation("text"))


def strip_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decimal digit deleted, leaving no gap."""
    return with_result(_corpus(spark, base_dir), X.strip_digits("text"))


def collapse_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of spaces reduced to one space."""
    return with_result(_corpus(spark, base_dir), X.collapse_spaces("text"))


def remove_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens holding '@' dropped."""
    return with_result(_corpus(spark, base_dir), X.remove_mentions("text"))


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens on the message stop list (exact case) dropped."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.remove_stop_words("text", rules.message_stop_words))


def clean_keep_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full cleaner without the stop-word step."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir), X.clean_keep_stop_words("text", rules.rules))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production cleaner: lexicons, links, punctuation, digits, spaces, mentions, stop words, trim."""
    rules = text_rules(spark, base_dir)
    return with_result(_corpus(spark, base_dir),
                       X.clean_text("text", rules.rules, rules.message_stop_words))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned messages split into ordered token lists at single spaces."""
    rules = text_rules(spark, base_dir)
    return _corpus(spark, base_dir).select("msg_id", "text", rules.tokens("text").alias("tokens"))


def filter_stop_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token lists after the second, case-insensitive stop pass."""
    rules = text_rules(spark, base_dir)
    return _corpus(spark, base_dir).select("msg_id", "text", rules.filtered_tokens("text").alias("tokens"))


def join_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered token lists rendered as space-separated text."""
    rules = text_rules(spark, base_dir)
    return _corpus(spark, base_dir).select("msg_id", X.join_tokens(rules.filtered_tokens("text")).alias("result"))


def filter_nonempty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines with at least one character."""
    return prepare.filter_nonempty(tables.feed(spark, base_dir), "line").select("line_id", "line")


def lexicon_rule_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rewrite rule fires over the export, to tune the lexicons."""
    rules = text_rules(spark, base_dir)
    return lexicon_stats.rule_hits(_corpus(spark, base_dir), tables.lexicon(spark, base_dir), rules.rules)


def rule_coverage_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rewrite rule, positive and negative messages where it fires."""
    rules = text_rules(spark, base_dir)
    return lexicon_stats.rule_hits_by_label(_corpus(spark, base_dir), tables.lexicon(spark, base_dir), rules.rules)


def emoticon_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often messages tagged happy or sad carry the matching label."""
    rules = text_rules(spark, base_dir)
    return lexicon_stats.emoticon_agreement(_corpus(spark, base_dir), rules.rules)


def _message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = text_rules(spark, base_dir)
    msgs = valid_messages(_corpus(spark, base_dir))
    return msgs.select("handle", binarize_label("target").alias("label"),
                       rules.filtered_tokens("text").alias("tokens"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and messages per cleaned, filtered token."""
    return tokens.token_counts(_message_tokens(spark, base_dir))


def top_tokens_by_label(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens among positive and among negative messages."""
    msgs = _message_tokens(spark, base_dir).where(F.col("label").isNotNull())
    return tokens.top_tokens_by_label(msgs, k)


def approx_distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated vocabulary size and number of handles, without exact distinct counts."""
    return tokens.approx_distinct(_message_tokens(spark, base_dir), tables.corpus(spark, base_dir))


def approx_top_tokens(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The heaviest tokens, counted with bounded memory per partition."""
    return tokens.approx_top_tokens(_message_tokens(spark, base_dir), k)
