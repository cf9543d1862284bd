"""Honour deletion requests: remove authors' messages, and their names from everyone else's.

The export lies in a versioned folder (see ``sources.versions``): readers see
the old rows until all new ones are written, also when the job fails.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import stored
from sentiflow.sources import tables, versions

EXPORT = "target string, msg_id bigint, posted string, flag string, handle string, text string"
REPORT = "handle string, rows_erased bigint, mentions_replaced bigint"
NAME = "[A-Za-z0-9_]"
REMOVED = "@removed"


def same_handle(handle: Column | str) -> Column:
    """A handle as it is compared: the case of ASCII letters doesn't matter."""
    return F.translate(handle, string.ascii_uppercase, string.ascii_lowercase)


def busiest_handles(export: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` handles with the most rows."""
    return (export.where("handle IS NOT NULL").groupBy(same_handle("handle").alias("handle")).count()
            .orderBy(F.desc("count"), "handle").limit(n).select("handle"))


def mentioned(text: Column | str) -> Column:
    """The handles that a text mentions, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"(?<!{NAME})@({NAME}+)"), F.lit(1)), same_handle)


def store_export(spark: SparkSession, root: str, export: DataFrame) -> None:
    """Make ``export`` the current content of the stored export."""
    rows = export.select(*tables.CORPUS_COLUMNS)
    versions.publish(spark, root, versions.last_version(spark, root)[0] + 1, {"export": versions.write_folder(rows, root, "export")})


def read_export(spark: SparkSession, root: str) -> DataFrame:
    state = versions.last_version(spark, root)[1]
    return versions.read_folders(spark, root, [state["export"]] if state else [], EXPORT)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Per handle of the last request: rows erased, and mentions replaced in the rows that stay."""
    state = versions.last_version(spark, root)[1]
    return versions.read_folders(spark, root, [state["report"]] if "report" in state else [], REPORT)


def erase_authors(spark: SparkSession, root: str, handles: DataFrame) -> None:
    """Remove the rows of the given handles, and replace mentions of them by ``@removed``.

    All other values stay as they are. Only rows that mention a requested
    handle are rewritten; running again with the same handles changes nothing.
    """
    number, state = versions.last_version(spark, root)
    requested = stored(handles.select(same_handle("handle").alias("handle")).where("handle IS NOT NULL").distinct(), "requests")
    export = read_export(spark, root).withColumn("author", same_handle("handle"))
    kept = stored(export.join(requested, F.col("author") == requested["handle"], "left_anti").drop("author")
                  .withColumn("row", F.monotonically_increasing_id()), "kept-rows")
    named = stored(kept.select("row", F.explode(mentioned("text")).alias("handle")).join(requested, "handle", "left_semi"), "mentions")
    names = named.groupBy("row").agg(F.array_join(F.collect_set("handle"), "|").alias("names"))
    pattern = F.concat(F.lit(f"(?i)(?<!{NAME})@("), F.col("names"), F.lit(f")(?!{NAME})"))
    text = F.when(F.col("names").isNull(), F.col("text")).otherwise(F.regexp_replace("text", pattern, F.lit(REMOVED)))
    rewritten = kept.join(names, "row", "left").withColumn("text", text).select(*tables.CORPUS_COLUMNS)

    erased = export.join(requested, F.col("author") == requested["handle"], "left_semi").groupBy(F.col("author").alias("handle"))
    report = (requested.join(erased.agg(F.count("*").alias("rows_erased")), "handle", "left")
              .join(named.groupBy("handle").agg(F.count("*").alias("mentions_replaced")), "handle", "left").na.fill(0))
    versions.publish(spark, root, number + 1, {"export": versions.write_folder(rewritten, root, "export"),
                                               "report": versions.write_folder(report, root, "report")})
