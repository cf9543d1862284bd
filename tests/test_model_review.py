"""Ranking of saved models, review of labels, wording drift and the archive of bare lines."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import text_rules
from sentiflow.plans import training
from sentiflow.streaming import jobs


def test_bare_lines_are_archived_once(spark, small, tmp_path):
    # Made-up lines: empty, blank, repeated, and with line breaks and quotes inside.
    batches = [["", "  ", "so happy", "so happy"], ['a, "b"\r\nc\td']]
    for lines in batches:
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in"))
    rules, out = text_rules(spark, small), str(tmp_path / "out")

    def run(checkpoint):
        source = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = jobs.start_message_archive(source, rules, out, str(tmp_path / checkpoint), {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None

    run("first")
    run("first")
    archive = jobs.read_message_archive(spark, out)
    assert sorted(r.line for r in archive.collect()) == sorted(sum(batches, []))
    assert archive.where(~F.col("tokens").eqNullSafe(rules.tokens("line"))).count() == 0
    assert sorted(r[2:] for r in jobs.read_message_volume(spark, out).collect()) == [(1, 0, 0, 0), (4, 1, 1, 1)]
    run("second")
    assert jobs.read_message_archive(spark, out).count() == 10


def test_classifiers_train_in_fewer_tasks_than_word_vectors(spark):
    messages = spark.createDataFrame([(float(n % 2), ["a", "b"]) for n in range(400)], "label double, tokens array<string>")
    messages = messages.repartition(100)
    embedding = training.fit_embedding(messages, 3, minCount=1, numPartitions=1)
    features = training.classifier_features(embedding, messages)
    assert features.rdd.getNumPartitions() == 13 and features.count() == 400
