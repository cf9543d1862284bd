"""Jobs over the received feed table: arrival health per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources import tables

LATE_SECONDS = 600


def latency_by_batch(feed: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per micro-batch: lines, lines with a send time, lines sent more than
    ``late_seconds`` before arrival, lines dated in the future, and the
    largest arrival delay in seconds. Sizes the late-data allowance of the
    send-time window counts."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return (feed.groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("sent_at").alias("dated_lines"),
                 F.count(F.when(delay > late_seconds * 1_000_000, 1)).alias("late_lines"),
                 F.count(F.when(delay < 0, 1)).alias("future_lines"),
                 (F.max(delay) / 1_000_000.0).alias("max_delay_seconds")))


def feed_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency_by_batch(tables.feed(spark, base_dir))
