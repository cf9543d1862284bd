"""A store of live scores whose small files are merged while the stream runs.

Every non-empty micro-batch adds one folder with a chosen number of files.
Lines belong to periods of successive arrival batches. Once a line of a later
period has arrived, the period is closed and its lines are written again as
few large files. The store is a versioned folder (``sources.versions``): a
version names the folders that hold its lines and, for each, the periods to
take from it. A merge changes what readers see by one new version, so they
find every line once before, during and after it, and a merge that is cut off
leaves nothing but a folder that no version names; the next micro-batch merges
anew. Lines that come late for a merged period are merged into it again.

One stream at a time writes to a store. Folders that the last version does not
name stay until someone who knows that no reader uses them removes them.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.sources import versions
from sentiflow.streaming.jobs import start_with_batches

BATCHES_PER_PERIOD = 360
MERGED_FILE_BYTES = 128 * 1024 * 1024
STORE_SCHEMA = "period bigint, text string, prediction double"


def period_of(batch_no: str = "batch_no", batches: int = BATCHES_PER_PERIOD):
    """The period of an arrival batch, counted from 0."""
    return F.floor(F.col(batch_no) / batches).cast("bigint")


def _state(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The last version: ``batches``, the last micro-batch of each query; ``folders``, the periods to take
    from each folder; ``merged``, the folders that merges wrote."""
    number, content = versions.last_version(spark, root)
    return number, content or {"batches": {}, "folders": {}, "merged": []}


def _take(spark: SparkSession, root: str, folders: dict[str, list[int]]) -> DataFrame:
    """The lines of the given periods of each folder; folders with the same periods are read together."""
    alike = defaultdict(list)
    for folder, periods in folders.items():
        alike[tuple(periods)].append(folder)
    rows = versions.read_folders(spark, root, [], STORE_SCHEMA)
    for periods, names in alike.items():
        rows = rows.unionAll(versions.read_folders(spark, root, names, STORE_SCHEMA).where(F.col("period").isin(*periods)))
    return rows


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every line written so far, once: period, text and prediction."""
    return _take(spark, root, _state(spark, root)[1]["folders"])


def _bytes(spark: SparkSession, root: str, folders: list[str]) -> int:
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{folder}") for folder in folders]
    system = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(system.getContentSummary(path).getLength() for path in paths)


def merge_closed_periods(spark: SparkSession, root: str, file_bytes: int = MERGED_FILE_BYTES) -> list[int]:
    """Merge each period that is over and lies in small files; returns the merged periods.

    A period becomes one file, or several of about ``file_bytes`` at most. A
    second call finds nothing to do.
    """
    number, state = _state(spark, root)
    periods = sorted({p for own in state["folders"].values() for p in own})
    done = []
    for period in periods[:-1]:
        parts = [folder for folder, own in state["folders"].items() if period in own]
        if len(parts) == 1 and parts[0] in state["merged"]:
            continue
        files = math.ceil(_bytes(spark, root, parts) / file_bytes)
        rows = _take(spark, root, {folder: [period] for folder in parts})
        merged = versions.write_folder(rows.coalesce(1) if files <= 1 else rows.repartition(files), root, "merged")
        left = {folder: [p for p in own if p != period] for folder, own in state["folders"].items()}
        folders = {folder: own for folder, own in left.items() if own} | {merged: [period]}
        state = {**state, "folders": folders, "merged": [f for f in [*state["merged"], merged] if f in folders]}
        number += 1
        versions.publish(spark, root, number, state)
        done.append(period)
    return done


def _add_batch(batch: DataFrame, batch_id: int, root: str, files: int) -> None:
    """Store a micro-batch unless it is there already; an empty one leaves nothing."""
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    number, state = _state(spark, root)
    if state["batches"].get(query, -1) >= batch_id:
        return
    rows = batch.persist()
    try:
        periods = sorted(row.period for row in rows.select("period").distinct().collect())
        if periods:
            folder = versions.write_folder(rows.coalesce(1) if files == 1 else rows.repartition(files), root, "batch")
            versions.publish(spark, root, number + 1, {
                **state, "batches": {**state["batches"], query: batch_id}, "folders": {**state["folders"], folder: periods}})
    finally:
        rows.unpersist()


def start_compacted_output(rows: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                           files: int = 1, file_bytes: int = MERGED_FILE_BYTES) -> StreamingQuery:
    """Add a stream of (period, text, prediction) to a store and merge its closed periods.

    ``files`` is the number of files of a micro-batch. Periods must not be null.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _add_batch(batch, batch_id, root, files)
        merge_closed_periods(batch.sparkSession, root, file_bytes)

    return start_with_batches(rows.select("period", "text", "prediction"), handle, checkpoint, trigger)
