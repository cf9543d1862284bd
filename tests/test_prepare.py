"""Shuffle positions, seeded splits, routing and repeats."""

from pyspark.sql import functions as F

from sentiflow.operators import prepare
from sentiflow.plans import corpus_reports
from sentiflow.sources import tables


def test_shuffle_is_a_permutation_independent_of_partitioning(spark, odd):
    c = tables.corpus(spark, odd)
    a = prepare.shuffle_rows(c, 7).select("msg_id", "target", "text", "position")
    b = prepare.shuffle_rows(c.repartition(5), 7).select("msg_id", "target", "text", "position")
    n = c.count()
    pos = [r.position for r in a.select("position").collect()]
    assert sorted(pos) == list(range(n))
    assert a.exceptAll(b).count() == 0
    other = prepare.shuffle_rows(c, 8).select("msg_id", "target", "text", "position")
    assert a.exceptAll(other).count() > 0
    first = a.where(F.col("position") < n // 100).select("target").distinct().count()
    assert first >= 2


def test_split_is_seeded_and_content_keyed(spark, data_root):
    c = tables.corpus(spark, f"{data_root}/sf0.1")
    a = prepare.train_test_split(c, 3)
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.1) <= 0.01
    b = prepare.train_test_split(c.repartition(7), 3)
    assert a.exceptAll(b).count() == 0
    per_row = a.groupBy(*c.columns).agg(F.countDistinct("split").alias("k"))
    assert per_row.where("k > 1").count() == 0


def test_validation_laws(spark, odd):
    c = tables.corpus(spark, odd)
    valid, bad = prepare.split_valid(c)
    assert valid.count() + bad.count() == c.count()
    header = bad.where("target = 'target'").select("reason").distinct().collect()
    assert [r.reason for r in header] == ["bad_label"]


def test_routed_tables(spark, odd):
    routed = corpus_reports.validate_corpus(spark, odd)
    assert set(r.reason for r in routed.select("reason").distinct().collect()) <= {"bad_label", "no_text"}


def test_dedupe_copies_sum(spark, odd):
    c = tables.corpus(spark, odd)
    d = prepare.dedupe_rows(c)
    assert d.agg(F.sum("copies")).first()[0] == c.count()
