"""Stream sources with a fixed schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line string"
FEED_SCHEMA = "line_id bigint, batch_no bigint, received_at timestamp, sent_at timestamp, line string"


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Message lines from a TCP socket, one ``line`` column.

    A socket cannot be replayed, so a restart may miss or repeat lines; use a
    landing folder (``landed_lines``) where delivery guarantees matter.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    return raw.select(F.col("value").alias("line"))


def landed_lines(spark: SparkSession, path: str, schema: str = FEED_SCHEMA, fmt: str = "parquet",
                 max_files_per_trigger: int | None = 1, tasks: int | None = None) -> DataFrame:
    """Lines from files landing in a folder, oldest file first.

    ``fmt`` is ``parquet`` (rows with the declared ``schema``) or ``text``
    (one line per row, giving a single ``line`` column). With one file per
    arrival batch and ``max_files_per_trigger=1`` every arrival batch becomes
    one micro-batch; the checkpoint records which files were done, so a
    restart resumes after the last finished batch.

    One task reads a file. ``tasks`` deals the lines of each micro-batch out
    to so many, for large files whose lines take long to score; their order
    within the micro-batch is lost.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        lines = reader.text(path).select(F.col("value").alias("line"))
    else:
        lines = reader.schema(schema).format(fmt).load(path)
    return lines.repartition(tasks) if tasks else lines
