"""Streams that remember: topic counts, topic alarms and dropped repeats, against plain loops.

All lines are made up for the tests.
"""

import random
from collections import  deque
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sentiflow.streaming import jobs, repeats, sources, topics

NOW = {"availableNow": True}
START = datetime(2031, 5, 1, 11, 58)


def feed(words, count, gaps=(0, 0, 1, 2)):
    """(line_id, batch_no, received_at, sent_at, line) in order of arrival, ten seconds a batch."""
    draw, rows, batch = random.Random(4), [], 0
    for i in range(count):
        batch += draw.choice(gaps)
        rows.append((i, batch, START + timedelta(seconds=10 * batch), None, draw.choice(words)))
    return rows


def arriving(spark, rows, folder, cuts):
    """A stream that delivers the rows in slices that end at ``cuts``."""
    for begin, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        spark.createDataFrame(rows[begin:end], sources.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return sources.landed_lines(spark, folder)


def scored(lines):
    """Stand-in for a model: lines with ``sad`` are negative."""
    return lines.withColumn("prediction", F.when(F.contains("line", F.lit("sad")), 0.0).otherwise(1.0))


def test_topics_of_a_line(spark):
    lines = spark.createDataFrame([("Hi @Ann_B, #Rain! #rain me@site.org ##x é@y @ #-",), ("",), (None,)], "line string")
    assert [r[0] for r in lines.select(topics.topics("line")).collect()] == [["@ann_b", "#rain", "#x", "@y"], [], None]


def plain_alarms(rows, silent):
    found, held = set(), {}
    for line_id, batch, _, _, line in rows:
        for topic in {word.lower() for word in line.split() if word[0] in "#@"}:
            recent, alarmed, last = held.get(topic, (None, False, None))
            if last is None or batch - last > silent:
                recent, alarmed = deque(maxlen=10), False
            recent.append("sad" in line)
            negative, rings = sum(recent), False
            if alarmed and negative <= 5:
                alarmed = False
            elif not alarmed and negative >= 8:
                alarmed = rings = True
            held[topic] = recent, alarmed, batch
            found.add((line_id, topic, 0.0 if "sad" in line else 1.0, len(recent), negative, rings))
    return found


@pytest.mark.parametrize("cuts", [[], [61, 62, 180]])
def test_topic_alarms(spark, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(topics, "SILENT_BATCHES", 12)
    words = ["#sun sad", "#sun sad @joe", "#sun", "@joe sad", "@ann", "-"]
    rows = feed(words[:2] + words[:3], 60) + [(i + 60, b + 90, t, s, x) for i, b, t, s, x in feed(words, 240, (0, 1, 1, 4))]
    alarms = topics.topic_alarms(scored(arriving(spark, rows, str(tmp_path / "in"), cuts)))
    jobs.start_stream(alarms.writeStream.format("parquet").option("path", str(tmp_path / "out")),
                      str(tmp_path / "checkpoint"), NOW).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert set(found) == plain_alarms(rows, 12) and len(found) == len(set(found))
    assert sum(row[-1] for row in found) >= 2


def test_repeats_are_dropped_also_over_a_restart(spark, tmp_path):
    rows = feed(["a", "A", "", " ", "b", *"cdefghijklmnop"], 300, (0, 0, 1, 3))
    expected = {(i, b, x) for i, b, _, _, x in rows
                if not any(x == other and (c == b and j < i or 1 <= b - c <= 5) for j, c, _, _, other in rows)}
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for begin, end in ((0, 101), (101, 300)):  # the second part arrives after a stop
        lines = arriving(spark, rows[begin:end], folder, [40, 41])
        repeats.start_without_repeats(lines, out, checkpoint, NOW, allowance=5).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_different_lines_are_remembered_in_few_groups(spark, tmp_path):
    rows = feed([f"line {n}" for n in range(900)], 900)
    lines = arriving(spark, rows, str(tmp_path / "in"), [])
    query = repeats.start_without_repeats(lines, str(tmp_path / "out"), str(tmp_path / "checkpoint"), NOW, allowance=900)
    query.awaitTermination()
    held = [progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress if progress["stateOperators"]]
    assert 0 < max(held) <= repeats.GROUPS
    assert spark.read.parquet(str(tmp_path / "out")).count() == len({row[-1] for row in rows}) > repeats.GROUPS
