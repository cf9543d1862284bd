"""Live jobs over a stream of message lines.

Every job takes a streaming DataFrame of lines (``line`` plus, when the source
provides them, ``line_id``, ``batch_no``, ``received_at`` and ``sent_at``),
an output folder and a checkpoint folder, and returns the running
``StreamingQuery``. Outputs are either Spark's exactly-once file sink or the
idempotent per-batch sink of ``sinks``; each job has a reader that turns its
output folder into the final result.

Per-batch reports group by ``batch_no`` inside each micro-batch, so they are
right for any source that delivers an arrival batch within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.cleaner import TextRules
from sentiflow.ml import models as M
from sentiflow.ml.scoring import score_messages
from sentiflow.operators.profile import is_blank
from sentiflow.sources import csv_files
from sentiflow.streaming import sinks

PRODUCTION_TRIGGER = {"processingTime": "10 seconds"}


def start_stream(writer, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint, every ten seconds unless told otherwise."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or PRODUCTION_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_with_batches(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
                       output_mode: str = "append") -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler``."""
    return start_stream(df.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint, trigger)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# -- lines -------------------------------------------------------------------

def start_line_archive(lines: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Store arriving lines unchanged (line_id, batch_no, line) as Parquet.

    Spark's file sink commits each micro-batch in its log, so a restart from
    the checkpoint neither repeats nor loses lines.
    """
    out = lines.select("line_id", "batch_no", "line")
    return start_stream(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def read_file_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


def preview_rows(batch: DataFrame, n: int = 1) -> DataFrame:
    """At most n rows of each arrival batch (lowest line ids first).

    A ranking limited to n per batch is cut before the shuffle, so even a
    huge batch sends only n rows per partition.
    """
    w = Window.partitionBy("batch_no").orderBy("line_id")
    return (batch.select("batch_no", "line_id", "line")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r"))


def start_preview(lines: DataFrame, out_dir: str, checkpoint: str, n: int = 1,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the first n records of each micro-batch's arrival batches."""
    handler = sinks.idempotent_batches(out_dir, sinks.write_parquet, prepare=lambda b: preview_rows(b, n))
    return start_with_batches(lines, handler, checkpoint, trigger)


def read_preview(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_parquet_batches(spark, out_dir, "batch_no bigint, line_id bigint, line string").select(
        "batch_no", "line_id", "line")


# -- cleaning and scoring ----------------------------------------------------

def clean_lines(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Each line with its cleaned tokens (first stop pass only)."""
    return lines.select("line_id", "batch_no", "line", rules.tokens("line").alias("tokens"))


def start_clean_batches(lines: DataFrame, rules: TextRules, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    out = clean_lines(lines, rules)
    return start_stream(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def score_lines(lines: DataFrame, rules: TextRules, embedding, kind: str, classifier) -> DataFrame:
    """Add ``prediction`` to each line; the same steps as training use."""
    scored = score_messages(lines, rules, embedding, {kind: classifier}, text_col="line")
    return scored.withColumnRenamed(f"prediction_{kind}", "prediction").drop(f"score_{kind}")


def start_scores(lines: DataFrame, rules: TextRules, embedding, kind: str, classifier,
                 out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store (line_id, text, prediction) for every arriving line."""
    scored = score_lines(lines, rules, embedding, kind, classifier)
    out = scored.select("line_id", F.col("line").alias("text"), "prediction")
    return start_stream(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


# -- CSV output ----------------------------------------------------------------

def start_csv_output(rows: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None, files: int | None = None) -> StreamingQuery:
    """Append each non-empty micro-batch as headerless CSV, exactly once.

    ``files`` is the most files a micro-batch may leave; by default every task writes one.
    """
    handler = sinks.idempotent_batches(out_dir, sinks.write_csv, prepare=lambda b: b.coalesce(files) if files else b)
    return start_with_batches(rows, handler, checkpoint, trigger)


def read_csv_output(spark: SparkSession, out_dir: str, schema: str = "text string, prediction double") -> DataFrame:
    paths = sinks.all_committed(spark, out_dir)
    return csv_files.read_csv_lossless(spark, paths, schema) if paths else _empty(spark, schema)


def write_by_arrival_batch(rows: DataFrame, target: str) -> None:
    """Lossless CSV with one sub-folder per arrival batch that has rows."""
    csv_files.write_csv_lossless(rows, target, partition_by=["batch_no"])


def start_nonempty_output(lines: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write the non-empty lines of each arrival batch; batches left with no
    line write nothing, not even an empty file."""
    kept = lines.where(F.length("line") > 0).select("batch_no", "line_id", "line")
    handler = sinks.idempotent_batches(out_dir, write_by_arrival_batch)
    return start_with_batches(kept, handler, checkpoint, trigger)


def read_nonempty_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written per arrival batch, from the output folder itself."""
    paths = sinks.all_committed(spark, out_dir)
    if not paths:
        return _empty(spark, "batch_no bigint, rows bigint")
    written = csv_files.read_csv_lossless(spark, paths, "line_id bigint, line string, batch_no bigint", out_dir)
    return written.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))


# -- bare text lines -----------------------------------------------------------

def line_volume(batch: DataFrame) -> DataFrame:
    """One row for a micro-batch with lines: all, empty, blank and repeated ones."""
    return batch.agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.length("line") == 0, 1)).alias("empty_lines"),
                     F.count(F.when(is_blank(F.col("line")), 1)).alias("blank_lines"),
                     (F.count(F.lit(1)) - F.countDistinct("line")).alias("repeated_lines")).where("lines > 0")


def start_message_archive(lines: DataFrame, rules: TextRules, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Archive a stream that carries only ``line``, such as a socket's.

    Every micro-batch adds its lines with their tokens to ``lines``, its counts
    to ``volume`` and its first record to ``preview``, three folders of
    ``out_dir``. Each part is written once, also when the batch is retried.
    """
    parts = [sinks.idempotent_batches(f"{out_dir}/{name}", sinks.write_parquet, prepare=prepare)
             for name, prepare in (("lines", lambda b: b.select("line", rules.tokens("line").alias("tokens"))),
                                   ("volume", line_volume), ("preview", lambda b: b.select("line").limit(1)))]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for part in parts:
                part(batch, batch_id)
        finally:
            batch.unpersist()

    return start_with_batches(lines.select("line"), handle, checkpoint, trigger)


def read_message_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """All archived lines with the number of the micro-batch that brought them."""
    stored = sinks.read_parquet_batches(spark, f"{out_dir}/lines", "line string, tokens array<string>")
    return stored.select(F.col("batch_id").cast("bigint").alias("batch_id"), "line", "tokens")


def read_message_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = ["lines", "empty_lines", "blank_lines", "repeated_lines"]
    stored = sinks.read_parquet_batches(spark, f"{out_dir}/volume", ", ".join(f"{c} bigint" for c in counts))
    return stored.select("query_id", F.col("batch_id").cast("bigint").alias("batch_id"), *counts)


# -- monitors ----------------------------------------------------------------

def batch_volume(batch: DataFrame) -> DataFrame:
    """Per arrival batch: lines, empty, blank, repeated and undated lines."""
    return (batch.groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.length("line") == 0, 1)).alias("empty_lines"),
                 F.count(F.when(is_blank(F.col("line")), 1)).alias("blank_lines"),
                 (F.count(F.lit(1)) - F.countDistinct("line")).alias("repeated_lines"),
                 F.count(F.when(F.col("sent_at").isNull(), 1)).alias("no_sent_at")))


def start_batch_volume(lines: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    handler = sinks.idempotent_batches(out_dir, sinks.write_parquet, prepare=batch_volume)
    return start_with_batches(lines, handler, checkpoint, trigger)


def read_batch_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("batch_no bigint, lines bigint, empty_lines bigint, blank_lines bigint, "
              "repeated_lines bigint, no_sent_at bigint")
    return sinks.read_parquet_batches(spark, out_dir, schema).drop("query_id", "batch_id")


def sent_minute_counts(lines: DataFrame, allowance: str = "10 minutes") -> DataFrame:
    """Running line counts per one-minute window of client send time.

    The watermark runs on the send time capped at the arrival time, so a
    client clock set in the future cannot push it ahead of real time and
    make punctual lines look late. State is kept per (capped-time window,
    send minute) and dropped once the watermark passes the window; lines
    more than ``allowance`` late may be dropped.
    """
    dated = lines.where(F.col("sent_at").isNotNull()).select(
        F.least("sent_at", "received_at").alias("clock"),
        F.date_trunc("minute", "sent_at").alias("window_start"))
    return (dated.withWatermark("clock", allowance)
            .groupBy(F.window("clock", "1 minute").alias("clock_window"), "window_start")
            .agg(F.count(F.lit(1)).alias("lines")))


def start_sent_minute_counts(lines: DataFrame, out_dir: str, checkpoint: str, allowance: str = "10 minutes",
                             trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's updated window counts (update mode)."""
    counts = sent_minute_counts(lines, allowance).select(
        F.col("clock_window.start").alias("clock_start"), "window_start", "lines")
    handler = sinks.idempotent_batches(out_dir, sinks.write_parquet)
    return start_with_batches(counts, handler, checkpoint, trigger, output_mode="update")


def read_sent_minute_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count per send minute: the latest update of each state group,
    summed over the groups of that minute."""
    updates = sinks.read_parquet_batches(spark, out_dir, "clock_start timestamp, window_start timestamp, lines bigint")
    latest = Window.partitionBy("query_id", "clock_start", "window_start").orderBy(F.desc("batch_id"))
    final = updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
    return final.groupBy("window_start").agg(F.sum("lines").alias("lines"))


def start_sentiment_by_batch(lines: DataFrame, rules: TextRules, embedding, kind: str, classifier,
                             out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per arrival batch: scored non-empty lines, positives and negatives."""
    scored = score_lines(lines.where(F.length("line") > 0), rules, embedding, kind, classifier)

    def counts(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("batch_no")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
                     F.count(F.when(F.col("prediction") == 0.0, 1)).alias("negative")))

    handler = sinks.idempotent_batches(out_dir, sinks.write_parquet, prepare=counts)
    return start_with_batches(scored, handler, checkpoint, trigger)


def read_sentiment_by_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = sinks.read_parquet_batches(spark, out_dir, "batch_no bigint, lines bigint, positive bigint, negative bigint")
    return parts.groupBy("batch_no").agg(F.sum("lines").alias("lines"), F.sum("positive").alias("positive"),
                                         F.sum("negative").alias("negative"))


# -- the serving job -----------------------------------------------------------

def serve_stream_scores(lines: DataFrame, rules: TextRules, embedding_path: str, kind: str,
                        classifier_path: str, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, files: int | None = None) -> StreamingQuery:
    """The live job: score every arriving line with the saved models and
    append (text, prediction) as headerless CSV per non-empty micro-batch.

    The models are loaded once. Lines of length 0 are dropped (Catalyst
    moves this filter ahead of the scoring); lines of spaces or only a
    mention are scored. The checkpoint plus the idempotent sink mean a
    restart neither repeats nor loses rows.
    """
    embedding = M.load_embedding(embedding_path)
    classifier = M.load_classifier(kind, classifier_path)
    scored = score_lines(lines, rules, embedding, kind, classifier)
    out = scored.where(F.length("line") > 0).select(F.col("line").alias("text"), "prediction")
    return start_csv_output(out, out_dir, checkpoint, trigger, files)
