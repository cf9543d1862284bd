"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import stored


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link neighbours of each node to the smallest of its neighbourhood.

    ``keep`` "larger" re-links a node's larger neighbours, "smaller" the node
    itself and its smaller neighbours. Both keep every component connected and
    flatten it; the minimum per node is stored first, so that Spark can split
    the join where a node has very many links.
    """
    both = links if keep == "smaller" else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    joined = both.join(least, "a")
    if keep == "larger":
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.where("a > least").select("a", F.col("least").alias("b"))
    return joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) of node numbers to one row (node, component) per linked node.

    A component is named by its smallest node. Each pass halves the depth of
    the components at least, and ends in a table, so a lost executor repeats
    one pass. Links from a node to itself say nothing and vanish.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_to_smallest(stored(_to_smallest(links, "larger"), "links"), "smaller"), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
