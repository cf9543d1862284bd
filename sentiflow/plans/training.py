"""Training, evaluation and export jobs for the sentiment classifiers.

The training flow: read the labelled export, set aside rows with an unusable
label or no text, split 90/10 by a seeded draw on row content, clean and
tokenize, fit Word2Vec on the training split, embed, fit one or more
classifiers on the same cached feature rows, save every model to its own
directory (never overwriting), then reload and score the hold-out set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text as X
from sentiflow.functions.labels import binarize_label
from sentiflow.ml import models as M
from sentiflow.ml.scoring import long_form, score_messages, with_tokens
from sentiflow.operators import metrics, prepare
from sentiflow.plans.common import TextRules, text_rules
from sentiflow.session import scratch_path, stored
from sentiflow.sources import csv_files, tables

DEFAULT_SEED = 42
DEFAULT_SIZE = 15
DEFAULT_KIND = "linear_svc"
#: Messages a task trains on, and the least number of tasks. Both follow from the rows
#: alone, so a training run is the same on every cluster.
TASK_MESSAGES, LEAST_TASKS = 25_000, 8
#: Tasks of the word vectors that make up one task of a classifier, which passes over its
#: rows dozens of times and is soon done with each of them.
JOINED_TASKS = 8


@dataclass
class SavedModels:
    """Where one training run saved its embedding and classifiers."""

    embedding: str
    classifiers: dict[str, str] = field(default_factory=dict)
    size: int = DEFAULT_SIZE


def labelled_split(corpus: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable rows with ``label`` (double) and ``split`` (train or test).

    The split draw is keyed on all export columns, the same draw the split
    export uses, so a row lands on the same side in every job.
    """
    rows = prepare.train_test_split(corpus, seed, columns=list(tables.CORPUS_COLUMNS))
    return (rows.withColumn("label", binarize_label("target").cast("double"))
            .where(F.col("label").isNotNull() & F.col("text").isNotNull()))


def shuffled(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rows in a random order that depends only on the seed and the rows.

    The export is ordered by label, and training on sentences in that order
    would end on one class. Rows are dealt to partitions by a seeded hash of
    their values and sorted by it; there is one partition for every
    TASK_MESSAGES rows.
    """
    tasks = max(LEAST_TASKS, -(-rows.count() // TASK_MESSAGES))
    return (rows.withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns)).repartition(tasks, "_draw")
            .sortWithinPartitions("_draw", *rows.columns).drop("_draw"))


def training_messages(rows: DataFrame, rules: TextRules, columns: list[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """``columns`` and tokens of the rows in training order.

    The whole cluster cleans the text; the cleaned rows are stored, then shuffled.
    """
    return shuffled(stored(with_tokens(tables.spread(rows), rules).select(*columns, "tokens"), "clean-messages"), seed)


def fit_embedding(messages: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED, **overrides):
    """Word vectors learned from ``training_messages``, in as many tasks as they have partitions."""
    return M.fit_word_vectors(messages, **{"vectorSize": size, "seed": seed,
                                           "numPartitions": messages.rdd.getNumPartitions(), **overrides})


def classifier_features(embedding: M.Word2VecModel, messages: DataFrame, *columns: str) -> DataFrame:
    """Vector, label and ``columns`` of ``training_messages``, in fewer and larger tasks."""
    tasks = max(LEAST_TASKS, -(-messages.rdd.getNumPartitions() // JOINED_TASKS))
    return M.embed(embedding, messages).select("features", "label", *columns).coalesce(tasks)


def train_models(corpus: DataFrame, rules: TextRules, kinds: list[str], embedding_path: str,
                 classifier_paths: dict[str, str], size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED,
                 embedding: M.Word2VecModel | None = None, word2vec_params: dict | None = None,
                 more: DataFrame | None = None) -> SavedModels:
    """Fit the embedding (unless given) and each classifier kind; save all.

    ``more`` holds further messages to train on, as text and label (double).
    Training features are computed once and kept (memory, spilling to disk)
    for every classifier fit, then released.
    """
    for kind in kinds:
        M.check_kind(kind)
    sentences = split_messages(corpus, rules, seed, more).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_models(sentences, kinds, embedding_path, classifier_paths, size, seed, embedding, word2vec_params)
    finally:
        sentences.unpersist()


def split_messages(corpus: DataFrame, rules: TextRules, seed: int = DEFAULT_SEED, more: DataFrame | None = None) -> DataFrame:
    """Label and tokens of the training split, and of ``more``, in training order."""
    train = labelled_split(corpus, seed).where(F.col("split") == "train").select("text", "label")
    train = train.unionByName(more) if more is not None else train
    return training_messages(train, rules, ["label"], seed)


def fit_models(sentences: DataFrame, kinds: list[str], embedding_path: str, classifier_paths: dict[str, str],
               size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED, embedding: M.Word2VecModel | None = None,
               word2vec_params: dict | None = None) -> SavedModels:
    """Fit and save as ``train_models`` does, on ``split_messages`` that the caller keeps persisted."""
    if embedding is None:
        embedding = fit_embedding(sentences, size, seed, **(word2vec_params or {}))
        M.save_model(embedding, embedding_path)
    features = classifier_features(embedding, sentences).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in kinds:
            M.save_model(M.fit_classifier(kind, features), classifier_paths[kind])
    finally:
        features.unpersist()
    return SavedModels(embedding_path, dict(classifier_paths), size)


def load_saved(saved: SavedModels, kinds: list[str]):
    embedding = M.load_embedding(saved.embedding)
    return embedding, {k: M.load_classifier(k, saved.classifiers[k]) for k in kinds}


def trained_models(spark: SparkSession, base_dir: str, kinds: list[str], size: int = DEFAULT_SIZE,
                   seed: int = DEFAULT_SEED, embedding_path: str | None = None,
                   classifier_paths: dict[str, str] | None = None) -> SavedModels:
    """Train and save an embedding and classifiers on a table folder's corpus.

    Every call fits anew. Models go to the given paths, which must not exist,
    else to new folders in the scratch space.
    """
    run_dir = scratch_path(spark, "models")
    paths = {k: (classifier_paths or {}).get(k, f"{run_dir}/{k}") for k in kinds}
    return train_models(tables.corpus(spark, base_dir), text_rules(spark, base_dir), kinds,
                        embedding_path or f"{run_dir}/embedding", paths, size, seed)


def _holdout_predictions(spark: SparkSession, base_dir: str, kinds: list[str], saved: SavedModels) -> DataFrame:
    embedding, classifiers = load_saved(saved, kinds)
    holdout = tables.spread(tables.holdout(spark, base_dir))
    return score_messages(holdout, text_rules(spark, base_dir), embedding, classifiers)


def _fit_one(spark: SparkSession, base_dir: str, kind: str, score_name: str,
             saved: SavedModels | None = None) -> DataFrame:
    scored = _holdout_predictions(spark, base_dir, [kind], saved or trained_models(spark, base_dir, [kind]))
    return scored.select("line_no", F.col(f"prediction_{kind}").alias("prediction"),
                         F.col(f"score_{kind}").alias(score_name))


def fit_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net logistic regression: hold-out prediction and probability."""
    return _fit_one(spark, base_dir, "logistic_regression", "probability")


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees: hold-out prediction and probability."""
    return _fit_one(spark, base_dir, "boosted_trees", "probability")


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest: hold-out prediction and vote-weighted probability."""
    return _fit_one(spark, base_dir, "random_forest", "probability")


def fit_linear_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM: hold-out prediction and signed margin."""
    return _fit_one(spark, base_dir, "linear_svc", "margin")


def train_classifier(spark: SparkSession, base_dir: str, kind: str = DEFAULT_KIND, size: int = DEFAULT_SIZE,
                     embedding_path: str | None = None, classifier_path: str | None = None) -> DataFrame:
    """Whole training job for one classifier; hold-out predictions.

    Shuffles and splits the export, writes the embedding and the classifier
    to two new directories (the given paths, else scratch space; existing
    ones are never overwritten), reloads both and scores every hold-out row
    (null text scores as an empty message).
    """
    saved = trained_models(spark, base_dir, [kind], size, embedding_path=embedding_path,
                           classifier_paths={kind: classifier_path} if classifier_path else None)
    scored = _holdout_predictions(spark, base_dir, [kind], saved)
    return scored.select("line_no", F.col(f"prediction_{kind}").alias("prediction"))


def train_all_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One embedding, four classifiers on the same features; every model's
    hold-out predictions (one row per line and model)."""
    kinds = list(M.KINDS)
    scored = _holdout_predictions(spark, base_dir, kinds, trained_models(spark, base_dir, kinds))
    return long_form(scored, ["line_no"], kinds).select("line_no", "model", "prediction")


def evaluate_saved_models(spark: SparkSession, base_dir: str, saved: SavedModels | None = None) -> DataFrame:
    """Load saved models, score the labelled hold-out rows once and report
    per-model, per-label confusion counts, precision, recall and F1.

    ``saved`` names the model directories; without it, all four classifiers
    are trained first."""
    kinds = list(saved.classifiers) if saved else list(M.KINDS)
    holdout = tables.holdout(spark, base_dir).withColumn("label", binarize_label("target").cast("double"))
    holdout = tables.spread(holdout.where(F.col("label").isNotNull()))
    saved = saved or trained_models(spark, base_dir, kinds)
    embedding, classifiers = load_saved(saved, kinds)
    scored = score_messages(holdout, text_rules(spark, base_dir), embedding, classifiers)
    pairs = long_form(scored, ["line_no", "label"], kinds)
    return metrics.compare_models(pairs).drop("accuracy")


def predict_batch(spark: SparkSession, base_dir: str, kind: str = DEFAULT_KIND,
                  saved: SavedModels | None = None) -> DataFrame:
    """Score every feed line as a table with a saved embedding and classifier.

    ``saved`` names the model directories; without it, models are trained first."""
    saved = saved or trained_models(spark, base_dir, [kind])
    embedding, classifiers = load_saved(saved, [kind])
    lines = tables.spread(tables.feed(spark, base_dir).select("line_id", "batch_no", "line"))
    scored = score_messages(lines, text_rules(spark, base_dir), embedding, classifiers, text_col="line")
    return scored.select("line_id", "line", F.col(f"prediction_{kind}").alias("prediction"))


def class_counts_by_batch(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Per micro-batch: scored lines and predicted positives and negatives."""
    return (scored.groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col(prediction_col) == 1.0, 1)).alias("positive"),
                 F.count(F.when(F.col(prediction_col) == 0.0, 1)).alias("negative")))


def score_feed_table(spark: SparkSession, base_dir: str, kind: str = DEFAULT_KIND,
                     saved: SavedModels | None = None) -> DataFrame:
    """Back-fill: batch-score the non-empty feed lines and count classes per
    micro-batch, as the live stream would have reported them. ``saved`` names
    the model directories; without it, models are trained first."""
    saved = saved or trained_models(spark, base_dir, [kind])
    embedding, classifiers = load_saved(saved, [kind])
    lines = prepare.filter_nonempty(tables.feed(spark, base_dir).select("line_id", "batch_no", "line"), "line")
    scored = score_messages(tables.spread(lines), text_rules(spark, base_dir), embedding, classifiers,
                            text_col="line")
    return class_counts_by_batch(scored, f"prediction_{kind}")


def fit_word_vectors(spark: SparkSession, base_dir: str, size: int = DEFAULT_SIZE, min_count: int = 5) -> DataFrame:
    """Fit word vectors on all usable labelled messages, save the model and
    return its vocabulary read back from the saved directory."""
    rows = labelled_split(tables.corpus(spark, base_dir))
    sentences = training_messages(rows, text_rules(spark, base_dir), []).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_embedding(sentences, size, minCount=min_count)
    finally:
        sentences.unpersist()
    path = f"{scratch_path(spark, 'word-vectors')}/embedding"
    M.save_model(model, path)
    return M.word_vectors_table(M.load_embedding(path))


def save_model(spark: SparkSession, base_dir: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Train and save an embedding and a classifier, then list what was
    saved: one row per saved model with its kind, directory and size."""
    saved = trained_models(spark, base_dir, [kind])
    embedding, classifiers = load_saved(saved, [kind])
    vocab = M.word_vectors_table(embedding).agg(F.count(F.lit(1)).alias("n"))
    return vocab.select(F.explode(F.array(
        F.struct(F.lit("embedding").alias("model"), F.lit(saved.embedding).alias("path"),
                 F.col("n").alias("vocabulary"), F.lit(embedding.getVectorSize()).alias("width")),
        F.struct(F.lit(kind).alias("model"), F.lit(saved.classifiers[kind]).alias("path"),
                 F.col("n").alias("vocabulary"),
                 F.lit(classifiers[kind].numFeatures).alias("width")))).alias("m")).select("m.*")


def load_model(spark: SparkSession, base_dir: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Reload a saved embedding and classifier and score the hold-out set."""
    return _fit_one(spark, base_dir, kind, "score")


def export_training_splits(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the train and test splits as headerless CSV folders and read
    them back: split, target, text."""
    out_dir = scratch_path(spark, "splits")
    corpus = tables.corpus(spark, base_dir)
    write_training_splits(corpus, f"{out_dir}/train", f"{out_dir}/test", seed)
    schema = "target string, text string"
    train = csv_files.read_csv_lossless(spark, f"{out_dir}/train", schema).withColumn("split", F.lit("train"))
    test = csv_files.read_csv_lossless(spark, f"{out_dir}/test", schema).withColumn("split", F.lit("test"))
    return train.unionByName(test).select("split", "target", "text")


def write_training_splits(corpus: DataFrame, train_path: str, test_path: str, seed: int = DEFAULT_SEED) -> None:
    """Seeded 90/10 split of (target, text) written losslessly as CSV.

    The train folder keeps the exported label text; the test folder holds
    the parsed class as text ('0', '1' or empty-null).
    """
    tagged = prepare.train_test_split(corpus, seed, columns=list(tables.CORPUS_COLUMNS))
    train = tagged.where(F.col("split") == "train").select("target", "text")
    test = tagged.where(F.col("split") == "test").select(
        binarize_label("target").cast("string").alias("target"), "text")
    csv_files.write_csv_lossless(train, train_path)
    csv_files.write_csv_lossless(test, test_path)


def export_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training rows with cleaned text, filtered tokens and the
    embedding rendered as text to one CSV folder, and read it back."""
    rules = text_rules(spark, base_dir)
    saved = trained_models(spark, base_dir, [])
    embedding = M.load_embedding(saved.embedding)
    train = tables.spread(labelled_split(tables.corpus(spark, base_dir)).where(F.col("split") == "train"))
    rows = (train.withColumn("clean_tokens", rules.tokens("text"))
            .withColumn("tokens", X.filter_stop_tokens("clean_tokens", rules.token_stop_words)))
    embedded = M.embed(embedding, rows)
    from pyspark.ml.functions import vector_to_array
    out = embedded.select(
        F.col("label").cast("int").alias("target"),
        X.join_tokens("clean_tokens").alias("text"),
        X.join_tokens("tokens").alias("text_transformed"),
        X.vector_to_string(vector_to_array("features")).alias("result"))
    path = f"{scratch_path(spark, 'features')}/features"
    csv_files.write_csv_lossless(out, path)
    return csv_files.read_csv_lossless(
        spark, path, "target int, text string, text_transformed string, result string")
