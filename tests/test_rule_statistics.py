"""Rule firing statistics against a brute-force replay of the rules in Python."""

import re
from collections import Counter

from sentiflow.functions.cleaner import text_rules
from sentiflow.functions.labels import binarize_label
from sentiflow.operators import lexicon_stats
from sentiflow.sources import tables


def replay(text, rules):
    """Apply the rules one after another; return the per-rule replacement counts."""
    fired = {}
    for r in rules:
        pattern = "[^A-Za-z]" + re.escape(r.key) + "[^A-Za-z]"
        text, n = re.subn(pattern, lambda m, rep=r.replacement: " " + rep + " ", text)
        if n:
            fired[r.key] = (n, r.kind, r.replacement)
    return fired


def test_rule_hits_match_replay(spark, small):
    rules = text_rules(spark, small).rules
    corpus = tables.corpus(spark, small)
    messages, replaced = Counter(), Counter()
    for row in corpus.where("text is not null").select("text").collect():
        for key, (n, _, _) in replay(row.text.lower(), rules).items():
            messages[key] += 1
            replaced[key] += n
    got = {r.rule_key: r for r in lexicon_stats.rule_hits(corpus, tables.lexicon(spark, small), rules).collect()}
    assert set(got) == {r.key for r in rules}
    for key, row in got.items():
        assert (row.messages, row.replacements) == (messages[key], replaced[key]), key


def test_emoticon_tags_match_replay(spark, small):
    rules = text_rules(spark, small).rules
    corpus = tables.corpus(spark, small)
    expected = Counter()
    rows = corpus.select("text", binarize_label("target").alias("label")).where(
        "text is not null and label is not null").collect()
    for row in rows:
        words = {rep for _, kind, rep in replay(row.text.lower(), rules).values() if kind == "emoticon"}
        tag = "both" if {"happy", "sad"} <= words else "happy" if "happy" in words else \
            "sad" if "sad" in words else "none"
        expected[(tag, row.label)] += 1
    got = {(r.tag, r.label): r.n for r in lexicon_stats.emoticon_agreement(corpus, rules).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == len(rows)


def test_rule_hits_by_label_match_replay(spark, small):
    rules = text_rules(spark, small).rules
    corpus = tables.corpus(spark, small)
    pos, neg = Counter(), Counter()
    rows = corpus.select("text", binarize_label("target").alias("label")).where(
        "text is not null and label is not null").collect()
    for row in rows:
        for key in replay(row.text.lower(), rules):
            (pos if row.label == 1 else neg)[key] += 1
    got = {r.rule_key: r for r in lexicon_stats.rule_hits_by_label(corpus, tables.lexicon(spark, small), rules)
           .collect()}
    assert set(got) == {r.key for r in rules}
    for key, row in got.items():
        assert (row.positive_messages, row.negative_messages) == (pos[key], neg[key]), key
        if pos[key] + neg[key]:
            assert abs(row.positive_share - pos[key] / (pos[key] + neg[key])) < 1e-12
        else:
            assert row.positive_share is None
