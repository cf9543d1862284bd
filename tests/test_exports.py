"""The split and feature exports, read back from their CSV folders."""

from pyspark.sql import functions as F

from sentiflow.functions.labels import binarize_label
from sentiflow.operators import prepare
from sentiflow.plans import training
from sentiflow.sources import tables


def test_split_export_round_trips_every_row(spark, odd):
    back = training.export_training_splits(spark, odd)
    corpus = tables.corpus(spark, odd)
    tagged = prepare.train_test_split(corpus, training.DEFAULT_SEED, columns=list(tables.CORPUS_COLUMNS))
    expected = (tagged.where("split = 'train'").select("split", "target", "text")
                .unionByName(tagged.where("split = 'test'").select(
                    "split", binarize_label("target").cast("string").alias("target"), "text")))
    assert back.count() == corpus.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_feature_export_laws(spark, small):
    back = training.export_features(spark, small).cache()
    rows = back.collect()
    assert rows
    for r in rows:
        assert r.target in (0, 1)
        values = r.result.strip("[]").split(",")
        assert len(values) == 15 and all(float(v) == float(v) for v in values)
        kept = r.text_transformed.split(" ") if r.text_transformed else []
        tokens = iter(r.text.split(" ") if r.text else [])
        assert all(any(t == k for t in tokens) for k in kept)
    usable = training.labelled_split(tables.corpus(spark, small)).where("split = 'train'").count()
    assert len(rows) == usable
    assert back.where(F.col("text").isNull()).count() == 0
