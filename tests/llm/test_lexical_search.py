"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

from sentiflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_force(docs, items, k=10):
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    number, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    found = set()
    for item_id, text in items:
        scored = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in counts)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found |= {(item_id, rank, doc_id, -score)
                  for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)}
    return found


def search(spark, docs, items):
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string, extra int"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()}


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 150)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 4)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "été", "ÉTÉ", "x_y", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 40))), 0) for i in range(1000)]
    # copies tie, and rank by id; odd rows have no terms or no id
    docs += [(2000 + i, docs[7][1], 0) for i in range(30)] + [(3000, None, 0), (3001, "", 0), (3002, "-- !", 0), (None, "w59 w58", 0)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(25)]
    items += [(100, docs[7][1]), (101, None), (102, "?"), (103, "unheard"), (104, "w59 W59 w58")]
    assert search(spark, docs, items) == brute_force([d[:2] for d in docs], items)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == set()
    assert search(spark, [(1, "a", 0)], []) == set()


def test_small_table_equals_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()
    found = search(spark, [(*d, 0) for d in docs], items)
    assert found == brute_force(docs, items)
