"""The text operators applied to whole tables of one folder.

Each function takes (spark, folder of Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    lexical_search,
    line_cleaning,
    mixing,
    near_dedup,
    passages,
    personal_data,
    quality_model,
    secret_scan,
    toxicity,
)
from sentiflow.llm.labelled import fold
from sentiflow.sources.tables import read_table

#: A document is held out of training when its fold is HELD_OUT of FOLDS.
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, white space aside."""
    return exact_dedup.mark_copies(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents repeat from documents before them."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.plan_mix(read_table(spark, base_dir, "documents"))


def line_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the line rules."""
    return line_cleaning.judge_documents(read_table(spark, base_dir, "documents")).drop("kept_text")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_dedup.link_near_copies(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(read_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.find_secrets(read_table(spark, base_dir, "documents"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_articles(read_table(spark, base_dir, "pages"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return byte_bpe.round_trip(read_table(spark, base_dir, "documents"), default_vocabulary())


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document from a model that never saw the held-out labels."""
    docs, held_out = read_table(spark, base_dir, "documents"), fold(QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = quality_model.train(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return _judged(quality_model.score(docs, model), held_out)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document from a model that never saw the held-out labels."""
    docs, held_out = read_table(spark, base_dir, "documents"), fold(TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return _judged(toxicity.score(docs, model), held_out)
