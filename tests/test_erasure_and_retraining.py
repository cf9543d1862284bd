"""Deletion requests, and retraining on lines that their emoticons label."""

import re

import pytest

from sentiflow.functions.cleaner import text_rules
from sentiflow.operators import erasure
from sentiflow.sources import tables
from sentiflow.streaming import jobs, sources

MENTION = re.compile("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_authors_and_their_names_are_erased(spark, odd, tmp_path):
    root, corpus = str(tmp_path), tables.corpus(spark, odd)
    # made-up rows besides the odd ones
    texts = ["Hi @Ann_B! @ann_b2 me@ann_b", "@ANN_B@ann_b", None, "@@ann_b é@Ann_b $1"]
    extra = spark.createDataFrame([("4", i, "", "", h, t) for i, (h, t) in enumerate(zip(["x", None, "y", "aNN_b"], texts))], erasure.EXPORT)
    erasure.store_export(spark, root, corpus.unionByName(extra))
    handles = erasure.busiest_handles(corpus).unionByName(spark.createDataFrame([("Ann_b",), ("nobody",)], "handle string"))
    requested = {erased.lower() for erased, in handles.collect()}
    before = rows_of(erasure.read_export(spark, root))
    erasure.erase_authors(spark, root, handles)
    after = rows_of(erasure.read_export(spark, root))

    def cleaned(text):
        return text and MENTION.sub(lambda m: "@removed" if m[1].lower() in requested else m[0], text)

    assert after == sorted(((*r[:5], cleaned(r[5])) for r in before if r[4] is None or r[4].lower() not in requested), key=str)
    report = {r.handle: r for r in erasure.read_report(spark, root).collect()}
    assert report.keys() == requested and sum(r.rows_erased for r in report.values()) == len(before) - len(after)
    assert report["ann_b"].rows_erased == 1 and report["ann_b"].mentions_replaced == 2
    erasure.erase_authors(spark, root, handles)
    assert rows_of(erasure.read_export(spark, root)) == after


def test_files_of_a_micro_batch(spark, tmp_path):
    lines = spark.createDataFrame([(i, 0, None, None, f"line {i}") for i in range(100)], sources.FEED_SCHEMA)
    lines.repartition(4).write.parquet(str(tmp_path / "in"))
    stream = sources.landed_lines(spark, str(tmp_path / "in"), max_files_per_trigger=None).select("line")
    jobs.start_csv_output(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), {"availableNow": True}, files=1).awaitTermination()
    assert len(list((tmp_path / "out").rglob("part-*.csv"))) == 1
    assert jobs.read_csv_output(spark, str(tmp_path / "out"), "line string").count() == 100
