"""Readers for the Parquet tables the jobs work on.

Each reader declares the columns it needs so that Catalyst prunes the scan to
them; filters written after a read are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_COLUMNS = ["target", "msg_id", "posted", "flag", "handle", "text"]
HOLDOUT_COLUMNS = ["line_no", "target", "text"]
SCORE_COLUMNS = ["line_no", "model", "prediction", "score"]
FEED_COLUMNS = ["line_id", "batch_no", "received_at", "sent_at", "line"]

MODEL_KINDS = ["logistic_regression", "boosted_trees", "random_forest", "linear_svc"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training messages in export order: label, id, date, flag, handle, text."""
    return read_table(spark, base_dir, "corpus", CORPUS_COLUMNS)


def holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled evaluation messages keyed by their line number."""
    return read_table(spark, base_dir, "holdout", HOLDOUT_COLUMNS)


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions of the four classifiers on the evaluation messages."""
    return read_table(spark, base_dir, "holdout_scores", SCORE_COLUMNS)


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received message lines in arrival order with their micro-batch number."""
    return read_table(spark, base_dir, "feed", FEED_COLUMNS)


def word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A saved word embedding: one vector per vocabulary word."""
    return read_table(spark, base_dir, "word_vectors", ["word", "vector"])


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite rules: contractions, emoticons and slang."""
    return read_table(spark, base_dir, "lexicon", ["kind", "rule_key", "replacement"])


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two stop lists: ``message`` (exact case) and ``token`` (any case)."""
    return read_table(spark, base_dir, "stop_words", ["list", "word"])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    A small table stored as one Parquet row group scans as a single task;
    text cleaning over it would then use one core. When the scan has fewer
    partitions than the cluster's default parallelism, rows are dealt out
    round-robin to that many partitions. Large inputs already split into
    many partitions and pass through unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
