"""The manifest against a plain recursive computation."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sentiflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, extra int"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v).encode() for v in row[:5]]
    return sha256(b"".join(b"-" if v is None else str(len(v)).encode() + b":" + v for v in values)).hexdigest()


def plain_tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where, strict=True):
            path += nodes[at ^ 1:(at ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        where = [at // 2 for at in where]
    return nodes[0], paths


def plain_manifest(rows):
    def order(value):
        return value is not None, value

    found, subroots = [], []
    ordered = sorted(rows, key=lambda r: (order(None if r[2] is None else r[2].encode()), order(r[0]), plain_leaf(r)))
    for _, group in groupby(ordered, key=lambda r: r[2]):
        group = list(group)
        subroot, paths = plain_tree([plain_leaf(r) for r in group])
        found += [(len(subroots), r, path) for r, path in zip(group, paths, strict=True)]
        subroots.append(subroot)
    root, above = plain_tree(subroots)
    return {(r[0], plain_leaf(r), subroots[tree], root, digest("".join(path + above[tree]))) for tree, r, path in found}


def prove(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = merkle.row_digest(*COLUMNS)
    changed = merkle.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    return merkle.prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(
        F.col("extra") == 1, changed).otherwise(leaf).alias("claimed"))).withColumn("digest", merkle.proof_digest("proof"))


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    # made-up rows: a large language, a lone row, missing values and ids, a row repeated in full
    rows = [(i * 3, "web", "en", i, f"text {i}", i % 4) for i in range(23)]
    rows += [(5, None, "é", 3, "", 0), (None, "web", None, None, None, 0), (2**60 + 1, "web", None, 7, "x\U0001F600", 1),
             (3, "web", "de", 1, "same", 0), (3, "web", "de", 1, "same", 0), (3, "web", "de", 1, "other", 0)]
    found = prove(spark, rows).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in found} == plain_manifest(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    changed = {r[0] for r in rows if r[5] == 1}
    assert {r.doc_id for r in found if not r.verified} == changed


def test_one_row_is_its_own_root(spark):
    [row] = prove(spark, [(1, "a", "en", 1, "t", 0)]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []


def test_empty_table_gives_nothing(spark):
    assert prove(spark, []).count() == 0
