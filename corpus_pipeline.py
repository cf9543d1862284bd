"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, documents, table folder) and returns a DataFrame,
which ``run`` writes and reads again as the next stage's documents. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality_model
from sentiflow.llm.labelled import fold
from sentiflow.llm.queries import QUALITY_FOLDS, QUALITY_HELD_OUT, default_vocabulary
from sentiflow.llm.text import stored
from sentiflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    usable = fold(QUALITY_FOLDS) != QUALITY_HELD_OUT
    return quality_model.keep_good(docs, quality_model.train(docs, read_table(spark, base_dir, "labels"), usable))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and whether they decode to the document's text."""
    named = docs.withColumn("doc_id", F.struct("doc_id", F.sha2("text", 256).alias("sha")))
    decoded = byte_bpe.encode_and_decode(named, default_vocabulary())
    return decoded.select("doc_id.doc_id", "ids", F.size("ids").alias("n_tokens"),
                          (F.sha2("data", 256) == F.coalesce("doc_id.sha", F.sha2(F.lit(""), 256))).alias("intact"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
