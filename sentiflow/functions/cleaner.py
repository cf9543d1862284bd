"""The cleaning rules as one bundle, read from their tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from sentiflow.functions import text as X
from sentiflow.functions.rules import Rule, load_rules, load_stop_lists
from sentiflow.sources import tables


@dataclass(frozen=True)
class TextRules:
    """Everything the message cleaner needs, in application order."""

    rules: list[Rule]
    message_stop_words: list[str]
    token_stop_words: list[str]

    def of_kind(self, kind: str) -> list[Rule]:
        return [r for r in self.rules if r.kind == kind]

    def tokens(self, text: Column | str) -> Column:
        """Cleaned message split into tokens (the first stop pass included)."""
        return X.tokenize(text, self.rules, self.message_stop_words)

    def filtered_tokens(self, text: Column | str) -> Column:
        """Tokens after the second, case-insensitive stop pass."""
        return X.filter_stop_tokens(self.tokens(text), self.token_stop_words)


def text_rules(spark: SparkSession, base_dir: str) -> TextRules:
    """Read the lexicon and both stop lists from a folder of tables."""
    stops = load_stop_lists(tables.stop_words(spark, base_dir))
    return TextRules(
        rules=load_rules(tables.lexicon(spark, base_dir)),
        message_stop_words=stops.get("message", []),
        token_stop_words=stops.get("token", []),
    )
