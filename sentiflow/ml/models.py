"""Word embeddings and the four sentiment classifiers, on Spark ML.

Hyperparameters have fixed, documented defaults and can be overridden per
call. Models are saved with Spark ML's writer, which refuses
to replace an existing directory, and reloaded by kind.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("logistic_regression", "boosted_trees", "random_forest", "linear_svc")

# Default hyperparameters. The number of partitions that Word2Vec trains in is part
# of the model's definition: it may follow the rows, but not the cluster's size.
WORD2VEC_DEFAULTS = dict(vectorSize=15, minCount=5, windowSize=5, maxIter=1, stepSize=0.025,
                         maxSentenceLength=1000, seed=42, numPartitions=8)
CLASSIFIER_DEFAULTS = {
    "logistic_regression": dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, threshold=0.5,
                                standardization=True, fitIntercept=True),
    "boosted_trees": dict(maxIter=10, maxDepth=5, maxBins=32, stepSize=0.1, lossType="logistic",
                          featureSubsetStrategy="auto", seed=42),
    "random_forest": dict(numTrees=10, maxDepth=5, maxBins=32, impurity="gini", bootstrap=True,
                          featureSubsetStrategy="auto", seed=42),
    "linear_svc": dict(maxIter=10, regParam=0.1, threshold=0.0, standardization=True, fitIntercept=True),
}
_ESTIMATORS = {"logistic_regression": LogisticRegression, "boosted_trees": GBTClassifier,
               "random_forest": RandomForestClassifier, "linear_svc": LinearSVC}
_MODELS = {"logistic_regression": LogisticRegressionModel, "boosted_trees": GBTClassificationModel,
           "random_forest": RandomForestClassificationModel, "linear_svc": LinearSVCModel}


def check_kind(kind: str) -> str:
    if kind not in KINDS:
        raise ValueError(f"unknown classifier kind {kind!r}; expected one of {', '.join(KINDS)}")
    return kind


def word2vec(tokens_col: str = "tokens", features_col: str = "features", **overrides) -> Word2Vec:
    params = {**WORD2VEC_DEFAULTS, **overrides}
    return Word2Vec(inputCol=tokens_col, outputCol=features_col, **params)


def fit_word_vectors(sentences: DataFrame, tokens_col: str = "tokens", **overrides) -> Word2VecModel:
    """Learn word vectors from token lists (one row per sentence).

    The vocabulary is every token, the empty token included, that occurs at
    least ``minCount`` times (at least once when ``minCount`` is 0). Spark
    builds the vocabulary on the driver; raise ``minCount`` and
    ``numPartitions`` for very large corpora. The model depends on the order
    of the sentences (see ``training.shuffled``).
    """
    if overrides.get("minCount", WORD2VEC_DEFAULTS["minCount"]) < 1:
        overrides = {**overrides, "minCount": 1}
    return word2vec(tokens_col, **overrides).fit(sentences.select(tokens_col))


def word_vectors_table(model: Word2VecModel) -> DataFrame:
    """The fitted vocabulary as (word, vector array<double>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def classifier(kind: str, features_col: str = "features", label_col: str = "label", **overrides):
    params = {**CLASSIFIER_DEFAULTS[check_kind(kind)], **overrides}
    return _ESTIMATORS[kind](featuresCol=features_col, labelCol=label_col, **params)


def fit_classifier(kind: str, training: DataFrame, features_col: str = "features",
                   label_col: str = "label", **overrides):
    """Fit one classifier kind on a (features, label double) DataFrame."""
    return classifier(kind, features_col, label_col, **overrides).fit(training)


def embed(model: Word2VecModel, df: DataFrame, tokens_col: str = "tokens",
          features_col: str = "features") -> DataFrame:
    """Average the vectors of each row's tokens (unknown tokens count as zeros).

    The empty token, which stands for a message that cleaned to nothing, is
    looked up like any other. Rows without any token get the zero vector.
    Works on tables and streams; the vocabulary is broadcast by Spark ML.
    """
    return model.copy().setInputCol(tokens_col).setOutputCol(features_col).transform(df)


def predict(kind: str, model, features: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``prediction`` (0.0/1.0) and ``score``.

    ``score`` is the positive-class probability, or the signed margin for
    ``linear_svc``. Intermediate model columns are dropped.
    """
    m = model.copy().setFeaturesCol(features_col)
    out = m.transform(features)
    if check_kind(kind) == "linear_svc":
        score = vector_to_array(F.col(m.getRawPredictionCol()))[1]
    else:
        score = vector_to_array(F.col(m.getProbabilityCol()))[1]
    out = out.withColumn("score", score)
    drop = [c for c in ("rawPrediction", "probability") if c in out.columns]
    return out.drop(*drop)


def save_model(model, path: str) -> str:
    """Save a fitted embedding or classifier; fails if ``path`` exists."""
    model.write().save(path)
    return path


def load_embedding(path: str) -> Word2VecModel:
    return Word2VecModel.load(path)


def saved_kind(spark: SparkSession, path: str) -> str:
    """The kind of classifier that a directory holds."""
    saved = DefaultParamsReader.loadMetadata(path, spark)["class"].rsplit(".", 1)[-1]
    kinds = {model.__name__: kind for kind, model in _MODELS.items()}
    if saved not in kinds:
        raise ValueError(f"{path} holds a {saved}, not a classifier")
    return kinds[saved]


def load_classifier(kind: str, path: str):
    return _MODELS[check_kind(kind)].load(path)
