"""Rewrite rules and stop lists, loaded from their tables.

Both are small lookup tables that do not grow with the message data. They
are read once on the driver, with an explicit size bound, and then travel as a
literal inside the query plan, so every executor applies the same rules
without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule kinds in the order the message cleaner applies them.
KIND_ORDER = ("contraction", "emoticon", "slang")

MAX_RULES = 20_000
MAX_STOP_WORDS = 200_000


@dataclass(frozen=True)
class Rule:
    kind: str
    key: str
    replacement: str


def order_rules(rules: list[Rule]) -> list[Rule]:
    """Application order: kind (contractions, emoticons, slang), then the
    longest key first, then keys in code-point order.

    Longest-first makes overlapping keys deterministic: ``can't've`` is tried
    before ``can't`` and ``g2g`` before ``g``.
    """
    def kind_rank(kind: str) -> tuple[int, str]:
        return (KIND_ORDER.index(kind), "") if kind in KIND_ORDER else (len(KIND_ORDER), kind)

    return sorted(rules, key=lambda r: (kind_rank(r.kind), -len(r.key), r.key))


def load_rules(lexicon: DataFrame, kinds: tuple[str, ...] | list[str] | None = None) -> list[Rule]:
    """Collect the lexicon's rules in application order.

    Rows with equal ``rule_key`` are copies and count once. Raises if the
    table holds more than ``MAX_RULES`` rules, since the rules are shipped
    with every task.
    """
    df = lexicon.select("kind", "rule_key", "replacement").where(
        F.col("rule_key").isNotNull() & F.col("replacement").isNotNull() & F.col("kind").isNotNull())
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    df = df.dropDuplicates(["rule_key"])
    rows = df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"lexicon holds more than {MAX_RULES} rules")
    return order_rules([Rule(r["kind"], r["rule_key"], r["replacement"]) for r in rows])


def load_stop_words(stop_words: DataFrame, list_name: str) -> list[str]:
    """Collect one stop list (``message`` or ``token``) as a sorted word list."""
    df = (stop_words.where((F.col("list") == list_name) & F.col("word").isNotNull())
          .select("word").distinct())
    rows = df.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list {list_name!r} holds more than {MAX_STOP_WORDS} words")
    return sorted(r["word"] for r in rows)


def load_stop_lists(stop_words: DataFrame) -> dict[str, list[str]]:
    """Collect every stop list in one pass: list name to sorted words."""
    df = stop_words.where(F.col("list").isNotNull() & F.col("word").isNotNull()).select("list", "word").distinct()
    rows = df.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop lists hold more than {MAX_STOP_WORDS} words")
    lists: dict[str, list[str]] = {}
    for r in rows:
        lists.setdefault(r["list"], []).append(r["word"])
    return {name: sorted(words) for name, words in lists.items()}
