"""Streams replayed from landed files: batch boundaries, empty batches,
lossless CSV output, exactly-once restarts and agreement with batch scoring."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import text_rules
from sentiflow.ml.scoring import score_messages
from sentiflow.plans import serving, training
from sentiflow.sources import tables
from sentiflow.streaming import jobs, sources

AVAILABLE_NOW = {"availableNow": True}

# Made-up arrival batches: two messages and an empty line; empty lines only;
# spaces, a lone mention and a repeated message; a comma and a double quote.
BATCHES = [
    ["good morning all", "what a bad day", ""],
    ["", ""],
    ["   ", "@only", "so happy", "so happy"],
    ['hello, "friend"'],
]


def land(spark, folder, batches, first_batch=0, first_id=0):
    line_id = first_id
    for b, lines in enumerate(batches, start=first_batch):
        rows = []
        for line in lines:
            line_id += 1
            rows.append((line_id, b, None, None, line))
        spark.createDataFrame(rows, sources.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return line_id


def finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_csv_output_skips_empty_batches_and_survives_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, BATCHES)
    rows = sources.landed_lines(spark, landing).where(F.length("line") > 0).select(
        F.col("line").alias("text"), F.lit(1.0).alias("prediction"))
    finish(jobs.start_csv_output(rows, out, ckpt, AVAILABLE_NOW))
    back = jobs.read_csv_output(spark, out)
    assert sorted(r.text for r in back.collect()) == sorted(
        ["good morning all", "what a bad day", "   ", "@only", "so happy", "so happy", 'hello, "friend"'])
    parts = list(Path(out).glob("query_id=*/batch_id=*/attempt=*/part-*"))
    assert len({p.parent.parent for p in parts}) == 3
    assert all(p.stat().st_size > 0 for p in parts)
    rows_again = sources.landed_lines(spark, landing).where(F.length("line") > 0).select(
        F.col("line").alias("text"), F.lit(1.0).alias("prediction"))
    finish(jobs.start_csv_output(rows_again, out, ckpt, AVAILABLE_NOW))
    assert jobs.read_csv_output(spark, out).count() == 7


def test_lines_of_one_file_are_dealt_to_several_tasks(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(1000).selectExpr("id AS line_id", "0L AS batch_no", "current_timestamp() AS received_at", "current_timestamp() AS sent_at",
                                 "'line ' || id AS line").coalesce(1).write.parquet(landing)
    lines = sources.landed_lines(spark, landing, tasks=4).select("line", F.spark_partition_id().alias("task"))
    finish(jobs.start_with_batches(lines, lambda batch, _: batch.write.parquet(out), str(tmp_path / "ckpt"), AVAILABLE_NOW))
    rows = spark.read.parquet(out)
    assert rows.select("line").distinct().count() == rows.count() == 1000
    assert rows.select("task").distinct().count() == 4


def test_new_checkpoint_adds_its_rows_to_the_same_output(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, landing, BATCHES[:1])
    for run in ("first", "second"):
        rows = sources.landed_lines(spark, landing).select(F.col("line").alias("text"), F.lit(1.0).alias("prediction"))
        finish(jobs.start_csv_output(rows, out, str(tmp_path / run), AVAILABLE_NOW))
    assert jobs.read_csv_output(spark, out).count() == 2 * len(BATCHES[0])


def test_monitors(spark, tmp_path):
    landing = str(tmp_path / "in")
    land(spark, landing, BATCHES)
    lines = lambda: sources.landed_lines(spark, landing)
    finish(jobs.start_batch_volume(lines(), str(tmp_path / "v"), str(tmp_path / "vc"), AVAILABLE_NOW))
    vol = {r.batch_no: r for r in jobs.read_batch_volume(spark, str(tmp_path / "v")).collect()}
    assert vol[1].lines == 2 and vol[1].empty_lines == 2 and vol[1].repeated_lines == 1
    assert vol[2].blank_lines == 1 and vol[2].repeated_lines == 1
    finish(jobs.start_preview(lines(), str(tmp_path / "p"), str(tmp_path / "pc"), 1, AVAILABLE_NOW))
    prev = jobs.read_preview(spark, str(tmp_path / "p")).collect()
    assert sorted(r.batch_no for r in prev) == [0, 1, 2, 3]
    finish(jobs.start_nonempty_output(lines(), str(tmp_path / "n"), str(tmp_path / "nc"), AVAILABLE_NOW))
    kept = {r.batch_no: r.rows for r in jobs.read_nonempty_output(spark, str(tmp_path / "n")).collect()}
    assert kept == {0: 2, 2: 4, 3: 1}


def test_sent_minute_windows_respect_bounds(spark, medium, tmp_path):
    feed = tables.feed(spark, medium)
    landing = str(tmp_path / "in")
    for start in range(0, 720, 90):
        feed.where((F.col("batch_no") >= start) & (F.col("batch_no") < start + 90)).coalesce(1) \
            .write.mode("append").parquet(landing)
        time.sleep(0.05)
    finish(jobs.start_sent_minute_counts(sources.landed_lines(spark, landing), str(tmp_path / "o"),
                                         str(tmp_path / "c"), trigger=AVAILABLE_NOW))
    got = {r.window_start: r.lines for r in jobs.read_sent_minute_counts(spark, str(tmp_path / "o")).collect()}
    dated = feed.where("sent_at is not null").withColumn("w", F.date_trunc("minute", "sent_at"))
    upper = {r.w: r.n for r in dated.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    lower = {r.w: r.n for r in dated.where(F.col("sent_at") >= F.col("received_at") - F.expr("INTERVAL 10 MINUTES"))
             .groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    for w, n in lower.items():
        assert got.get(w.replace(tzinfo=None) if w.tzinfo else w, 0) >= n
    for w, n in got.items():
        assert n <= upper[w]


def test_stream_scores_equal_batch_scores(spark, medium, tmp_path):
    saved = training.trained_models(spark, medium, ["linear_svc"])
    embedding, classifiers = training.load_saved(saved, ["linear_svc"])
    rules = text_rules(spark, medium)
    feed = tables.feed(spark, medium)
    landing = str(tmp_path / "in")
    for start in range(0, 720, 240):
        feed.where((F.col("batch_no") >= start) & (F.col("batch_no") < start + 240)).coalesce(1) \
            .write.mode("append").parquet(landing)
        time.sleep(0.05)
    finish(jobs.start_scores(sources.landed_lines(spark, landing), rules, embedding, "linear_svc",
                             classifiers["linear_svc"], str(tmp_path / "o"), str(tmp_path / "c"), AVAILABLE_NOW))
    streamed = jobs.read_file_sink(spark, str(tmp_path / "o")).select("line_id", "prediction")
    batch = score_messages(feed, rules, embedding, classifiers, "line").select(
        "line_id", F.col("prediction_linear_svc").alias("prediction"))
    assert streamed.count() == feed.count()
    assert streamed.exceptAll(batch).count() == 0


def test_serving_validates_before_reading(tmp_path):
    def never():
        raise AssertionError("read before validation")

    for args in [("fit", 15, "linear_svc"), ("train", 50, "linear_svc"), ("score", 15, "svm")]:
        with pytest.raises(ValueError, match="usage"):
            serving.train_then_serve(*args, "e", "c", "o", corpus=never, rules=never, lines=never,
                                     checkpoint=str(tmp_path))
