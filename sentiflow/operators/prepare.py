"""Preparing the labelled export for training: checks, repeats, order, splits.

Randomness is seeded and keyed on row content, so a row's draw does not
depend on partitioning, file order or executor retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.labels import binarize_label


def project_training_columns(corpus: DataFrame) -> DataFrame:
    """Keep the label and the text; drop id, date, flag and handle."""
    return corpus.select("target", "text")


def with_label(df: DataFrame, target: str = "target", out: str = "label") -> DataFrame:
    return df.withColumn(out, binarize_label(target))


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose raw text has at least one character (spaces count)."""
    return df.where(F.length(column) > 0)


def validation_reason(df: DataFrame) -> Column:
    """Why a labelled row cannot be used: ``bad_label``, else ``no_text``."""
    return (F.when(binarize_label("target").isNull(), F.lit("bad_label"))
            .when(F.col("text").isNull(), F.lit("no_text")))


def split_valid(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route rows into (valid, quarantine).

    A row is quarantined when its label does not parse (``bad_label``) or,
    failing that, when its text is null (``no_text``). Empty or blank text,
    odd integer labels and repeated rows are valid. Both outputs come from one
    tagged plan, so the row counts always add up to the input.
    """
    tagged = corpus.withColumn("reason", validation_reason(corpus))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def training_rows(corpus: DataFrame) -> DataFrame:
    """Rows usable for training: parsed label and non-null text, with ``label``."""
    return (corpus.withColumn("label", binarize_label("target"))
            .where(F.col("label").isNotNull() & F.col("text").isNotNull()))


def dedupe_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row (nulls equal) with its number of ``copies``.

    The aggregation is partial on the map side, so a text repeated across a
    large share of the data is counted locally before the shuffle.
    """
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_labels(corpus: DataFrame) -> DataFrame:
    """Message ids labelled both positive and negative."""
    labelled = (corpus.select("msg_id", binarize_label("target").alias("label"))
                .where(F.col("msg_id").isNotNull() & F.col("label").isNotNull()))
    return (labelled.groupBy("msg_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"),
                 F.count(F.when(F.col("label") == 0, 1)).alias("n_negative"))
            .where((F.col("n_positive") > 0) & (F.col("n_negative") > 0)))


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the given columns.

    Uses the top 53 bits of a seeded 64-bit xxHash of the values, so equal
    rows always draw the same number.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def train_test_split(df: DataFrame, seed: int = 42, weights: tuple[float, float] = (0.9, 0.1),
                     columns: list[str] | None = None, out: str = "split") -> DataFrame:
    """Tag each row ``train`` or ``test`` by a seeded draw on its content.

    ``weights`` are normalised; rows equal in ``columns`` (default all) go the
    same way. The split is a narrow projection: no shuffle, and the same
    answer on every rerun and partitioning.
    """
    total = float(sum(weights))
    train_share = weights[0] / total
    cols = columns or df.columns
    u = seeded_unit(seed, *cols)
    return df.withColumn(out, F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def with_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number rows 0..n-1 in the given order without a single-task window.

    The rows are range-partitioned and sorted, written to the checkpoint
    folder so the numbering is computed over stable partitions, and each row's
    position is its partition's offset plus its index inside the partition.
    Only one row per partition travels to compute the offsets.
    """
    staged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
            .drop("_part", "_row", "_offset"))


def shuffle_rows(df: DataFrame, seed: int = 42, columns: list[str] | None = None,
                 out: str = "position") -> DataFrame:
    """A seeded pseudo-random permutation of the rows, as a ``position`` column.

    Rows are ordered by a seeded hash of their content, then by the content
    itself, so the permutation depends only on the seed and the rows. Exact
    copies are told apart by an input-order tie-breaker, which lets a heavily
    repeated row spread over several sort partitions; since copies are
    identical, which copy takes which position cannot be observed.
    """
    cols = columns or df.columns
    keyed = df.withColumn("_draw", F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]))
    keyed = keyed.withColumn("_tie", F.monotonically_increasing_id())
    order = [F.col("_draw")] + [F.col(c).asc_nulls_first() for c in cols] + [F.col("_tie")]
    return with_positions(keyed, order, out).drop("_draw", "_tie")

