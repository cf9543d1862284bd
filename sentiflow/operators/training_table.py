"""A stored training table that labelled deliveries keep current.

The table has one row per message whose usable rows all agree in label and
text. Everything else is set aside: rows without an id, a label or a text in a
quarantine table, and all rows of a message that was ever contradicted in a
conflict table. Deliveries may come in any order and more than once.

Messages are dealt to shards by their id. A delivery is combined with the
shards that it touches, and only those are written anew; conflicts and
quarantine only grow, by one folder a delivery. The new state becomes visible
when its version file is written (see ``sources.versions``), together with the
delivery's name, so a delivery is either applied as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.labels import binarize_label
from sentiflow.operators.prepare import validation_reason
from sentiflow.session import path_exists, stored
from sentiflow.sources import tables, versions

#: Shards of a new table. Choose so many that one shard of the final table fits a few tasks.
SHARDS = 16
#: Rows of a shard that one task combines.
PART_ROWS = 500_000
#: Copies of a row that are written out at a time.
COPIES_AT_ONCE = 10_000

TRAINING = "msg_id bigint, label int, text string, copies bigint"
CONFLICTS = "msg_id bigint, label int, text string"
QUARANTINE = "target string, msg_id bigint, posted string, flag string, handle string, text string, reason string"


def rejection_reason(rows: DataFrame) -> Column:
    """Why a row can't be used: ``bad_label``, ``no_text`` or ``no_id``; null for usable rows."""
    return F.coalesce(validation_reason(rows), F.when(F.col("msg_id").isNull(), F.lit("no_id")))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("msg_id"), F.lit(shards)).cast("int")


def _dealt(rows: DataFrame, shard: Column, touched: int, size: int) -> DataFrame:
    """Rows with their ``shard`` and ``part``, all rows of a part in one task.

    One shuffle serves both the grouping by message and the writing by shard.
    """
    parts = -(-size // (PART_ROWS * max(touched, 1))) or 1
    part = F.pmod(F.xxhash64("msg_id", F.lit("part")), F.lit(parts)).cast("int")
    return rows.withColumns({"shard": shard, "part": part}).repartition(parts * max(touched, 1), "shard", "part")


def _written_out(readings: DataFrame) -> DataFrame:
    """One row per copy, in steps, so that no array holds all copies of a row."""
    steps = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_AT_ONCE)))
    rest = F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("step") * COPIES_AT_ONCE).cast("int")
    return (readings.withColumn("step", steps).withColumn("copy", F.explode(F.array_repeat(F.lit(0), rest)))
            .select("msg_id", "label", "text"))


def apply_delivery(spark: SparkSession, root: str, name: str, delivery: DataFrame, shards: int = SHARDS) -> bool:
    """Bring the table in ``root`` up to date with a delivery of export rows.

    Returns False, and changes nothing, if a delivery of this name was applied
    before. ``shards`` counts for a new table only. If the job fails, the last
    complete state stays readable and the delivery can be handed in again.
    """
    number, state = versions.last_version(spark, root)
    state = state or {"shards": shards, "training": {}, "conflicts": [], "quarantine": [], "deliveries": []}
    if name in state["deliveries"]:
        return False
    shard = _shard(state["shards"])
    tagged = delivery.select(*tables.CORPUS_COLUMNS).withColumn("reason", rejection_reason(delivery))
    rejected = versions.write_folder(tagged.where("reason IS NOT NULL"), root, "quarantine")

    usable = tagged.where("reason IS NULL").select("msg_id", binarize_label("target").alias("label"), "text")
    arrived = stored(usable.groupBy("msg_id", "label", "text").agg(F.count("*").alias("copies")), "delivery")
    touched = [row[0] for row in arrived.select(shard).distinct().collect()]  # at most one number a shard
    held = versions.read_folders(spark, root, [state["training"][str(s)] for s in touched if str(s) in state["training"]],
                                 TRAINING)
    readings = held.unionByName(arrived)
    known_conflicts = versions.read_folders(spark, root, state["conflicts"], CONFLICTS).select("msg_id").distinct()

    # one row per message, however many rows it has: it agrees if its least and its greatest reading are the same
    reading = F.when(~F.col("settled"), F.struct("label", "text"))
    everything = readings.withColumn("settled", F.lit(False)).unionByName(
        known_conflicts.where(shard.isin(touched)).withColumn("settled", F.lit(True)), allowMissingColumns=True)
    messages = _dealt(everything, shard, len(touched), readings.count()).groupBy("shard", "part", "msg_id").agg(
        F.min(reading).alias("least"), F.max(reading).alias("greatest"),
        F.sum("copies").alias("copies"), F.max("settled").alias("settled")).where("least IS NOT NULL")
    agreed = ~F.col("settled") & (F.col("least") == F.col("greatest"))

    # written once: agreed messages by shard, and beside them the ids of contradicted ones
    written = versions.write_folder(messages.select(
        "msg_id", *[F.when(agreed, F.col(c)).alias(c.split(".")[-1]) for c in ("least.label", "least.text", "copies")],
        agreed.alias("agreed"), "shard"), root, "training", ["agreed", "shard"])
    messages = versions.read_folders(spark, root, [written], f"{TRAINING}, agreed boolean, shard int")
    # read by its own folder, so that Spark knows how small it is and needn't shuffle the readings
    aside = f"{written}/agreed=false"
    contradicted = versions.read_folders(spark, root, [aside] if path_exists(spark, f"{root.rstrip('/')}/{aside}") else [],
                                         "msg_id bigint").select("msg_id")
    conflicts = _written_out(readings.join(contradicted, "msg_id", "left_semi"))
    state["conflicts"].append(versions.write_folder(conflicts, root, "conflicts"))
    state["quarantine"].append(rejected)
    filled = {row[0] for row in messages.where("agreed").select("shard").distinct().collect()}
    for s in touched:
        state["training"].pop(str(s), None)
        if s in filled:
            state["training"][str(s)] = f"{written}/agreed=true/shard={s}"
    state["deliveries"].append(name)
    versions.publish(spark, root, number + 1, state)
    return True


def read_training(spark: SparkSession, root: str) -> DataFrame:
    """msg_id, label, text and copies of every message whose rows agree."""
    return versions.read_folders(spark, root, list(versions.last_version(spark, root)[1].get("training", {}).values()), TRAINING)


def read_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """All usable rows of contradicted messages."""
    return versions.read_folders(spark, root, versions.last_version(spark, root)[1].get("conflicts", []), CONFLICTS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable rows as they were delivered, with the reason."""
    return versions.read_folders(spark, root, versions.last_version(spark, root)[1].get("quarantine", []), QUARANTINE)
