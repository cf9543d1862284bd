"""The stored training table: laws that hold for any division and order of deliveries."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentiflow.operators import training_table
from sentiflow.session import stored
from sentiflow.sources import tables

COLUMNS = "target string, msg_id bigint, posted string, flag string, handle string, text string"


def delivery(spark, *rows):
    """Made-up export rows from (target, msg_id, text)."""
    return spark.createDataFrame([(t, i, "then", "NO_QUERY", "ann", x) for t, i, x in rows], COLUMNS)


def state(spark, root):
    return [sorted(map(tuple, read(spark, root).collect()), key=str) for read in (
        training_table.read_training, training_table.read_conflicts,
        lambda s, r: training_table.read_quarantine(s, r).select("target", "msg_id", "text", "reason"))]


def test_deliveries_in_any_order_and_repeated(spark, tmp_path):
    parts = {
        "mon": [("4", 1, "good"), ("4", 1, "good"), ("0", 2, "bad"), ("neg", 3, "x"), ("4", None, "y"), ("4", 4, None)],
        "tue": [("0", 2, "bad"), ("0", 1, "good"), ("2", 5, ""), ("4", 6, "a")],
        "wed": [("4", 1, "good"), ("4", 6, "A"), ("0", 7, "new"), ("1", 5, "")],
    }
    results = []
    for n, order in enumerate((["mon", "tue", "wed"], ["wed", "mon", "mon", "tue", "wed"])):
        root = str(tmp_path / str(n))
        applied = [training_table.apply_delivery(spark, root, name, delivery(spark, *parts[name]), shards=3) for name in order]
        assert sum(applied) == 3
        results.append(state(spark, root))
    assert results[0] == results[1]
    training, conflicts, quarantine = results[0]
    assert training == [(2, 0, "bad", 2), (5, 1, "", 2), (7, 0, "new", 1)]
    assert conflicts == sorted([(1, 1, "good")] * 3 + [(1, 0, "good"), (6, 1, "a"), (6, 1, "A")], key=str)
    assert [row[3] for row in quarantine] == ["no_text", "no_id", "bad_label"]


def test_odd_export_adds_up(spark, odd, tmp_path):
    corpus = tables.corpus(spark, odd).withColumn("part", F.pmod(F.xxhash64("text", "posted"), F.lit(3)))
    for part in range(3):
        training_table.apply_delivery(spark, str(tmp_path), f"part {part}", corpus.where(F.col("part") == part))
    training = training_table.read_training(spark, str(tmp_path))
    copies, ids, rows = training.agg(F.sum("copies"), F.countDistinct("msg_id"), F.count("*")).first()
    aside = training_table.read_conflicts(spark, str(tmp_path)).count() + training_table.read_quarantine(spark, str(tmp_path)).count()
    assert ids == rows and copies + aside == corpus.count()


def test_a_delivery_is_written_once_as_it_came_and_once_merged(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(training_table, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    rows = delivery(spark, ("0", 1, "bad"), ("4", 1, "good"), *[("4", n, f"text {n}") for n in range(2, 100)])
    training_table.apply_delivery(spark, str(tmp_path), "first", rows)
    # 100 readings as they came, 98 messages with the id of a contradicted one, and its 2 conflicting rows
    written = sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
    assert [df.count() for df in kept] == [100] and written == 99 + 2
