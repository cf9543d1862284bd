"""One Spark ML pipeline trains, saves, reloads and scores like the jobs."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import text_rules
from sentiflow.ml.stages import MessageTokenizer, sentiment_pipeline
from sentiflow.plans import training
from sentiflow.sources import tables


def test_tokenizer_stage_matches_cleaner(spark, small):
    rules = text_rules(spark, small)
    corpus = tables.corpus(spark, small)
    stage = MessageTokenizer.from_rules(rules)
    a = stage.transform(corpus).select("msg_id", "text", "tokens")
    b = corpus.select("msg_id", "text", rules.filtered_tokens(F.coalesce("text", F.lit(""))).alias("tokens"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pipeline_round_trip(spark, small, tmp_path):
    rules = text_rules(spark, small)
    train = training.labelled_split(tables.corpus(spark, small)).where("split = 'train'")
    model = sentiment_pipeline(rules, "linear_svc").fit(train)
    path = str(tmp_path / "pipeline")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    holdout = tables.holdout(spark, small)
    a = model.transform(holdout).select("line_no", "prediction")
    b = reloaded.transform(holdout).select("line_no", "prediction")
    assert a.count() == holdout.count()
    assert a.exceptAll(b).count() == 0
    assert reloaded.stages[0].text_rules() == rules
