"""Model properties: vocabulary, width, quality floors, save and reload."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import text_rules
from sentiflow.ml import models as M
from sentiflow.ml.scoring import score_messages
from sentiflow.plans import training
from sentiflow.sources import tables


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    run = tmp_path_factory.mktemp("models")
    rules = text_rules(spark, medium)
    saved = training.train_models(tables.corpus(spark, medium), rules, list(M.KINDS), str(run / "embedding"),
                                  {k: str(run / k) for k in M.KINDS})
    return rules, saved


def test_vocabulary_is_tokens_meeting_min_count(spark, medium):
    rules = text_rules(spark, medium)
    rows = training.labelled_split(tables.corpus(spark, medium))
    sentences = training.with_tokens(rows, rules).select("tokens")
    counts = Counter()
    for r in sentences.collect():
        counts.update(r.tokens)
    model = M.fit_word_vectors(sentences, vectorSize=15, minCount=5)
    vocab = M.word_vectors_table(model).collect()
    assert {r.word for r in vocab} == {t for t, n in counts.items() if n >= 5}
    assert all(len(r.vector) == 15 for r in vocab)


def test_quality_on_holdout(spark, medium, trained):
    rules, saved = trained
    embedding, classifiers = training.load_saved(saved, list(M.KINDS))
    holdout = tables.holdout(spark, medium).where(F.col("target").isin("0", "4"))
    scored = score_messages(holdout, rules, embedding, classifiers).withColumn(
        "label", (F.col("target") == "4").cast("double")).cache()
    n = scored.count()
    majority = max(scored.where("label = 1").count(), scored.where("label = 0").count()) / n
    for kind in M.KINDS:
        p = F.col(f"prediction_{kind}")
        acc = scored.where(p == F.col("label")).count() / n
        classes = {r[0] for r in scored.select(p).distinct().collect()}
        if kind == "logistic_regression":
            assert acc >= majority - 0.02
        else:
            assert acc >= 0.65, kind
            assert classes == {0.0, 1.0}, kind
        score = F.col(f"score_{kind}")
        cut = 0.0 if kind == "linear_svc" else 0.5
        if kind != "random_forest":
            assert scored.where((p == 1.0) != (score > cut)).count() == 0, kind


def test_saving_refuses_to_overwrite(trained):
    _, saved = trained
    model = M.load_embedding(saved.embedding)
    with pytest.raises(Exception):
        M.save_model(model, saved.embedding)


def test_reloaded_models_predict_the_same(spark, medium, trained, tmp_path):
    rules, saved = trained
    embedding, classifiers = training.load_saved(saved, ["linear_svc"])
    again = str(tmp_path / "svc")
    M.save_model(classifiers["linear_svc"], again)
    reloaded = {"linear_svc": M.load_classifier("linear_svc", again)}
    feed = tables.feed(spark, medium).select("line_id", "line")
    a = score_messages(feed, rules, embedding, classifiers, "line").select("line_id", "prediction_linear_svc")
    b = score_messages(feed, rules, embedding, reloaded, "line").select("line_id", "prediction_linear_svc")
    assert a.exceptAll(b).count() == 0


def test_equal_lines_equal_predictions_and_the_empty_token_is_looked_up(spark, medium, trained):
    rules, saved = trained
    embedding, classifiers = training.load_saved(saved, ["linear_svc"])
    # Made-up lines: two copies, and lines that clean to nothing.
    lines = spark.createDataFrame([(1, "great day"), (2, "great day"), (3, ""), (4, "   "), (5, "@only"),
                                   (6, None)], "line_id long, line string")
    out = {r.line_id: r for r in M.embed(embedding, training.with_tokens(lines, rules, "line")).collect()}
    words = {r.word: r.vector for r in M.word_vectors_table(embedding).collect()}
    assert any(words[""])
    for i in (3, 4, 5, 6):
        assert out[i].features.toArray().tolist() == pytest.approx(words[""])
    nothing = spark.createDataFrame([([],)], "tokens array<string>")
    assert M.embed(embedding, nothing).first().features.toArray().tolist() == [0.0] * 15
    scored = {r.line_id: r.prediction_linear_svc
              for r in score_messages(lines, rules, embedding, classifiers, "line").collect()}
    assert scored[1] == scored[2]
    assert scored[3] == scored[4] == scored[5] == scored[6]


def test_training_order_depends_on_seed_and_rows_only(spark):
    # Made-up rows ordered by label, as the export is.
    rows = [(i // 50, f"text {i}") for i in range(100)]
    orders = []
    for data, parts in ((rows, 1), (rows[::-1], 7)):
        df = spark.createDataFrame(data, "label int, text string").repartition(parts)
        orders.append([r.text for r in training.shuffled(df).collect()])
    assert orders[0] == orders[1] != [t for _, t in rows]
    assert training.shuffled(spark.createDataFrame(rows, "label int, text string"), seed=1).first().text != orders[0][0]


def test_training_job_uses_its_paths_and_fits_every_time(spark, small, tmp_path):
    paths = [{"embedding_path": str(tmp_path / f"e{i}"), "classifier_path": str(tmp_path / f"c{i}")} for i in (0, 1)]
    lines = {training.train_classifier(spark, small, **p).count() for p in paths}
    assert all((tmp_path / name / "metadata").exists() for name in ("e0", "c0", "e1", "c1"))
    assert lines == {tables.holdout(spark, small).count()}
    with pytest.raises(Exception, match="exist"):
        training.train_classifier(spark, small, **paths[0])
