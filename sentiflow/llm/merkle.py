"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

A row's leaf is the SHA-256 of its values. The leaves of one language form a
tree in which two neighbours at a time become their common digest until one
is left, the subroot; the subroots of all languages form the top tree in the same way. A
row's proof is the list of sibling digests on its way to the root. Whoever
holds a row, its proof and the root can tell whether the row was changed.

Trees are cut into superblocks of 2**BLOCK_LEVELS neighbours. On the way up,
each superblock is reduced to one node; these nodes, a few thousand times
fewer, are the leaves of the next tier. On the way down, the leaves of a
superblock and the outer nodes that its way to the root needs, one row, are
cogrouped: the same task reduces the block locally, joins local and outer
proof and folds the rows' claimed leaves. No task sees more than one
superblock, however large a language is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.text import stored

#: Levels that one task reduces: 4096 neighbours.
BLOCK_LEVELS = 12

#: A proof lists one entry a level: "<" or ">" for the side of the sibling, then its digest; empty where there is none.
LEFT, RIGHT, ALONE = "<", ">", ""


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values: each as its UTF-8 length, a colon and the value, or ``-`` for null."""
    def part(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _join(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode("ascii")).hexdigest()


def local_tree(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level, lowest first."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([_join(tree[-1][i:i + 2]) for i in range(0, len(tree[-1]), 2)])
    return tree


def local_proof(tree: list[list[str]], place: int) -> list[str]:
    """The siblings on the way from a leaf to the top of a local tree."""
    proof = []
    for level in tree[:-1]:
        other = place ^ 1
        proof.append(ALONE if other >= len(level) else (LEFT if other < place else RIGHT) + level[other])
        place >>= 1
    return proof


def fold(node: str, proof: Iterable[str]) -> str:
    """The root that a leaf and a proof lead to."""
    for sibling in proof:
        node = _join((sibling[1:], node) if sibling[:1] == LEFT else (node, sibling[1:]))
    return node


def _levels(total: int) -> int:
    """Levels that a superblock is reduced by in a tree of ``total`` nodes."""
    return min(BLOCK_LEVELS, (int(total) - 1).bit_length())


def _ranked(rows: DataFrame, order: list[Column], tree: Column) -> DataFrame:
    """Add ``tree``, ``place`` (from 0, by ``order``) and ``total``, the size of the row's tree.

    ``order`` must begin with the columns that name the tree. Rows are sorted
    over all partitions, and a row's place comes from the counts of the
    partitions before its own, so no task sorts a whole tree.
    """
    dealt = stored(rows.orderBy(*order).withColumns({
        "part": F.spark_partition_id(), "at": F.monotonically_increasing_id(), "tree": tree}), "sorted-leaves")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("rows").over(Window.partitionBy("tree")).alias("total"))
    return (dealt.join(begins, ["part", "tree"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of (tree, place, total, node)."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        total = block["total"].iloc[0]
        tree = local_tree(block["node"].tolist(), _levels(total))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1],
                             "total": [-(-total >> BLOCK_LEVELS)], "node": tree[-1]})

    return _blocks(nodes.select("tree", "place", "total", "node")).groupBy("tree", "block").applyInPandas(
        top, "tree long, place long, total long, node string")


def _outer(tops: DataFrame) -> DataFrame:
    """For each node of (tree, place, total, node): the top of its tree and the proof up to it."""
    if tops.where("total > 1").isEmpty():
        return tops.select("tree", "place", F.col("node").alias("top"), F.array().cast("array<string>").alias("proof"))
    above = _outer(stored(_reduced(tops), "merkle-tier"))

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = local_tree(block["node"].tolist(), _levels(block["total"].iloc[0]))
        rest = list(outer["proof"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "top": outer["top"].iloc[0],
                             "proof": [local_proof(tree, i) + rest for i in range(len(block))]})

    cogrouped = _blocks(tops).groupBy("tree", "block").cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block"))
    return stored(cogrouped.applyInPandas(prove, "tree long, place long, top string, proof array<string>"), "merkle-proofs")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Proofs for all rows, and whether their claimed leaves lead to the root.

    ``rows`` holds doc_id, lang, leaf and ``claimed``, the leaf of the row as
    someone else has it. Returns doc_id, leaf, subroot, root, proof (array, see
    ``fold``), folded_root and verified. Leaves ascend by doc_id within a
    language (null first), rows that share an id by leaf; languages ascend
    bytewise, null first. Rows repeated in full are leaves of their own. An
    empty table has no root and gives an empty result.
    """
    langs = _ranked(rows.select("lang").distinct(), [F.asc_nulls_first("lang")], F.lit(0)).select(
        F.col("lang").alias("tree_lang"), F.col("place").alias("lang_place"), F.col("total").alias("langs"))
    langs = stored(langs, "merkle-languages")
    numbered = rows.join(langs, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        F.col("lang_place").alias("lang_tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "claimed")
    placed = _ranked(numbered, [F.asc("lang_tree"), F.asc_nulls_first("doc_id"), F.asc("leaf")], F.col("lang_tree"))
    # ids travel as text: pandas would turn long columns with nulls into doubles
    leaves = stored(placed.select("tree", "place", "total", F.col("doc_id").cast("string").alias("doc_id"),
                                  F.col("leaf").alias("node"), "claimed"), "merkle-leaves")

    blocks = stored(_reduced(leaves), "merkle-tier")
    inner = _outer(blocks)
    subroots = inner.where("place = 0").join(langs, F.col("tree") == F.col("lang_place")).select(
        F.lit(0).cast("long").alias("tree"), F.col("lang_place").alias("place"), F.col("langs").alias("total"),
        F.col("top").alias("node"))
    upper = _outer(stored(subroots, "merkle-subroots")).select(
        F.col("place").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("upper_proof"))
    outer = stored(inner.join(upper, "tree").select(
        "tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper_proof").alias("outer_proof")), "merkle-outer-nodes")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = local_tree(block["node"].tolist(), _levels(block["total"].iloc[0]))
        rest, root = list(outer["outer_proof"].iloc[0]), outer["root"].iloc[0]
        proofs = [local_proof(tree, i) + rest for i in range(len(block))]
        folded = [fold(claimed, proof) for claimed, proof in zip(block["claimed"], proofs, strict=True)]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": outer["subroot"].iloc[0],
                             "root": root, "proof": proofs, "folded_root": folded,
                             "verified": [f == root for f in folded]})

    proven = _blocks(leaves).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "doc_id string, leaf string, subroot string, root string, proof array<string>, "
                "folded_root string, verified boolean")
    return proven.withColumn("doc_id", F.col("doc_id").cast("long"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests, lowest first."""
    return F.sha2(F.array_join(F.transform(proof, lambda sibling: F.substring(sibling, 2, 64)), ""), 256)
