"""What people feel about hashtags and accounts, live.

A topic is ``#`` or ``@`` with the letters, digits and underscores after it,
in lower case. The sign counts only where no such character stands before it, so e-mail
addresses name no topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentiflow.functions.cleaner import TextRules
from sentiflow.streaming import sinks
from sentiflow.streaming.jobs import score_lines, start_stream, start_with_batches

TOPIC = "(?<![A-Za-z0-9_])[#@][A-Za-z0-9_]+"

#: An alarm looks at so many lines of a topic. It goes off at ALARM_AT negative ones and ends at CALM_AT or fewer.
ALARM_LINES, ALARM_AT, CALM_AT = 10, 8, 5
#: Arrival batches after which a silent topic is forgotten.
SILENT_BATCHES = 360


def topics(line: Column | str) -> Column:
    """The different topics of a line."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(TOPIC), F.lit(0)), F.lower))


# -- counts per window -----------------------------------------------------------

def topic_sentiment(scored: DataFrame, window: str = "5 minutes", allowance: str = "10 minutes") -> DataFrame:
    """Running counts per arrival window and topic: lines, and those predicted positive.

    ``scored`` holds received_at, line and prediction. A window's counts are
    dropped from memory ``allowance`` after its end; lines that arrive
    later than that may be dropped.
    """
    named = scored.select("received_at", "prediction", F.explode(topics("line")).alias("topic"))
    return (named.withWatermark("received_at", allowance).groupBy(F.window("received_at", window).alias("window"), "topic")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"))
            .select(F.col("window.start").alias("window_start"), "topic", "lines", "positive"))


def start_topic_sentiment(lines: DataFrame, rules: TextRules, embedding, kind: str, classifier, out_dir: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score arriving lines and write each micro-batch's updated topic counts."""
    counts = topic_sentiment(score_lines(lines, rules, embedding, kind, classifier))
    return start_with_batches(counts, sinks.idempotent_batches(out_dir, sinks.write_parquet), checkpoint, trigger, "update")


def read_topic_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last count of every window and topic, added up over restarts with a new checkpoint."""
    updates = sinks.read_parquet_batches(spark, out_dir, "window_start timestamp, topic string, lines bigint, positive bigint")
    last = Window.partitionBy("query_id", "window_start", "topic").orderBy(F.desc("batch_id"))
    return (updates.withColumn("age", F.row_number().over(last)).where("age = 1").groupBy("window_start", "topic")
            .agg(F.sum("lines").alias("lines"), F.sum("positive").alias("positive")))


# -- alarms ------------------------------------------------------------------------

ALARMS = "line_id long, topic string, prediction double, recent_lines int, recent_negative int, alarm boolean"
HISTORY = "recent string, alarmed boolean, last_batch long"


def _watch(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow one topic. ``recent`` holds its last predictions, ``-`` for a negative and ``+`` for any other one."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(parts).sort_values(["batch_no", "line_id"])
    recent, alarmed, last = state.get if state.exists else ("", False, 0)
    found = []
    for batch, line_id, prediction in zip(rows.batch_no.tolist(), rows.line_id, rows.prediction, strict=True):
        if batch > last + SILENT_BATCHES:
            recent, alarmed = "", False
        last, recent = batch, (recent + ("-" if prediction == 0.0 else "+"))[-ALARM_LINES:]
        negative = recent.count("-")
        rings = not alarmed and negative >= ALARM_AT
        alarmed = negative > CALM_AT and (alarmed or rings)
        found.append((line_id, key[0], prediction, len(recent), negative, rings))
    state.update((recent, alarmed, last))
    forget_after(state, last + SILENT_BATCHES)
    yield pd.DataFrame(found, columns=["line_id", "topic", "prediction", "recent_lines", "recent_negative", "alarm"])


def batch_clock(lines: DataFrame) -> DataFrame:
    """Add ``clock``, on which one arrival batch is one second, as the clock for forgetting state.

    Lines of the newest batch are never late, also when a micro-batch ends
    within it. Batch 0 is second 1, since a new query takes second 0 for late.
    """
    return lines.withColumn("clock", F.timestamp_seconds(F.col("batch_no") + 1)).withWatermark("clock", "1 second")


def forget_after(state: GroupState, batch: int) -> None:
    """Let the state time out once the newest arrival batch is well past ``batch``."""
    state.setTimeoutTimestamp(max((batch + 2) * 1000, state.getCurrentWatermarkMs() + 1))


def topic_alarms(scored: DataFrame) -> DataFrame:
    """Each line's topics with their recent mood, and whether this line sets off an alarm.

    ``scored`` holds line_id, batch_no, line and prediction, in the order of
    batch_no. A topic's lines count in the order of batch_no, then line_id.
    After an alarm a topic must calm down before it can set off another.
    Topics that are silent for over SILENT_BATCHES start anew.
    """
    named = batch_clock(scored).select("clock", "batch_no", "line_id", "prediction", F.explode(topics("line")).alias("topic"))
    return named.groupBy("topic").applyInPandasWithState(_watch, ALARMS, HISTORY, "append", GroupStateTimeout.EventTimeTimeout)


def start_topic_alarms(lines: DataFrame, rules: TextRules, embedding, kind: str, classifier, out_dir: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score arriving lines and store the mood of their topics; rows with ``alarm`` are the alarms.

    Spark's file sink and the checkpoint see to it that a restart repeats none.
    """
    alarms = topic_alarms(score_lines(lines, rules, embedding, kind, classifier))
    return start_stream(alarms.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)
