"""Mix sources to target weights by repeating documents.

Tokens are counted per source, each source gets a target number of tokens
from its weight, and target / available is the source's repetition rate. A
document is taken floor(rate) times, plus once more with a probability equal
to the fraction. The draw is a hash of the document's id and its source's
seed, so a rerun or a retried task takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.text import stored, word_count

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Seeds tried per source.
DRAWS = 32


def source_targets(sizes: DataFrame, weight: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target tokens per source so that all targets add up to all tokens.

    ``sizes`` has one row per (source, source_size). Sources share the total
    by weight; a target stops at ``max_repeats`` times its source's size and
    the excess is shared among the others by weight. That is a common level
    L with target = min(limit, L * weight): with sources ordered by limit /
    weight, L is the largest level found when the first k are at their limit.
    The windows see one row per source, not per document.
    """
    limit = F.col("source_size").cast("double") * max_repeats
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source")
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everything) - before) / rest)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "weight",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def repeating_weights(length: int = 3) -> Column:
    """Weights 1, 2, .., ``length``, 1, 2, .. over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return (F.row_number().over(order) - 1) % length + 1


def copies(target: Column, size: Column, seed: Column) -> Column:
    """How often a document is taken when its source has ``size`` tokens and a ``target``."""
    rate = F.when(size > 0, target / size).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("draw_id", seed), 11) / F.lit(2.0**53)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def source_plan(sizes: DataFrame, seed: int = 20) -> DataFrame:
    """One row per source: source, source_size, weight, target, and the seed its documents are drawn with.

    ``sizes`` holds draw_id, source and size. A few very long documents can
    carry one draw far from the target, so each source is drawn with DRAWS
    seeds and keeps the one whose words come nearest.
    """
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    repeating_weights()), "source-targets")
    seeds = F.explode(F.sequence(F.lit(seed), F.lit(seed + DRAWS - 1))).alias("seed")
    drawn = _with_source(sizes, targets).select("source", "draw_id", "size", "source_size", "target", seeds)
    words = F.sum(copies(F.col("target"), F.col("source_size"), F.col("seed")) * F.col("size"))
    nearest = (drawn.groupBy("source", "target", "seed").agg(words.alias("words"))
               .groupBy("source").agg(F.min_by("seed", F.struct(F.abs(F.col("words") - F.col("target")), "seed")).alias("seed")))
    return stored(_with_source(nearest, targets), "source-plan")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source; a null source matches itself."""
    named = sources.withColumnRenamed("source", "planned_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source")


def _draw_id() -> Column:
    """What a document's draws follow from: its id, or its text if it has none."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", _draw_id().alias("draw_id"), "source", word_count(F.col("text")).alias("size")),
                  "document-sizes")


def plan_mix(docs: DataFrame, seed: int = 20) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken.

    Null or blank text has size 0 and takes nothing; a null source is a
    source of its own; repeated rows are drawn alike, and so are documents
    without doc_id that have the same text; an empty table gives an empty result.
    """
    sizes = _sizes(docs)
    taken = copies(F.col("target"), F.col("source_size"), F.col("seed"))
    return (_with_source(sizes, source_plan(sizes, seed))
            .select("doc_id", "size", "source_size", "target", taken.alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix(docs: DataFrame, seed: int = 20) -> DataFrame:
    """The mixed corpus: each document as many times as ``plan_mix`` takes it."""
    rows = docs.select(F.struct("*").alias("document"), _draw_id().alias("draw_id"), "source")
    taken = copies(F.col("target"), F.col("source_size"), F.col("seed"))
    return (_with_source(rows, source_plan(_sizes(docs), seed))
            .select("document", F.explode(F.array_repeat(F.lit(1), taken.cast("int")))).select("document.*"))
