"""Jobs over the labelled export: checks, repeats, profiles, order and splits.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that write output take or create a folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.labels import binarize_label as label_of
from sentiflow.operators import erasure, prepare, profile
from sentiflow.plans.common import text_rules, valid_messages
from sentiflow.session import scratch_path
from sentiflow.sources import tables

DEFAULT_SEED = 42


def project_training_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and message text of every exported row."""
    return prepare.project_training_columns(tables.corpus(spark, base_dir))


def binarize_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's exported label text with its parsed 0/1 class."""
    c = tables.corpus(spark, base_dir)
    return c.select("msg_id", "target", label_of("target").alias("label"))


def route_rows(corpus: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows and quarantined rows (with a reason) in one pass.

    The tagged rows are written once, partitioned by outcome; the clean table
    is the ``outcome=valid`` partition and the quarantine the others.
    Returns the (clean, quarantine) folder paths.
    """
    tagged = corpus.withColumn("outcome", F.coalesce(prepare.validation_reason(corpus), F.lit("valid")))
    tagged.write.partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=valid", out_dir


def read_quarantine(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Quarantined rows of a routed folder, with their reason."""
    routed = spark.read.parquet(routed_dir)
    return (routed.where(F.col("outcome") != "valid")
            .select("msg_id", "target", "text", F.col("outcome").alias("reason")))


def reason_counts(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Rows per outcome (valid or a quarantine reason) of a routed folder."""
    return spark.read.parquet(routed_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def validate_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows of the export: unparseable label, else null text.

    The number of rows per reason is stored beside the routed rows.
    """
    out_dir = scratch_path(spark, "validated-corpus")
    route_rows(tables.corpus(spark, base_dir), f"{out_dir}/rows")
    reason_counts(spark, f"{out_dir}/rows").write.json(f"{out_dir}/counts")
    return read_quarantine(spark, f"{out_dir}/rows")


def dedupe_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct export rows with their number of copies."""
    return prepare.dedupe_rows(tables.corpus(spark, base_dir))


def erase_authors(spark: SparkSession, base_dir: str, handles: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Store the export, honour deletion requests on it, and read it back.

    Without ``handles`` the busiest authors stand in for the requests.
    """
    root, corpus = root or scratch_path(spark, "stored-export"), tables.corpus(spark, base_dir)
    erasure.store_export(spark, root, corpus)
    erasure.erase_authors(spark, root, handles if handles is not None else erasure.busiest_handles(corpus))
    return erasure.read_export(spark, root)


def conflicting_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message ids labelled both positive and negative."""
    return prepare.conflicting_labels(tables.corpus(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per parsed class, unusable labels included."""
    return profile.label_balance(tables.corpus(spark, base_dir))


def corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the export's text."""
    return profile.corpus_profile(tables.corpus(spark, base_dir))


def handle_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per author handle and their label mix."""
    return profile.handle_activity(tables.corpus(spark, base_dir))


def daily_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per posting day and class."""
    return profile.daily_label_counts(tables.corpus(spark, base_dir))


def handle_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly positive share per author handle, to spot accounts whose labels flip."""
    return profile.weekly_label_mix(tables.corpus(spark, base_dir))


def top_repeated_texts(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k texts posted most often."""
    return profile.top_repeated_texts(tables.corpus(spark, base_dir), k)


def shuffle_rows(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The export in a seeded random order, with each row's position."""
    c = tables.corpus(spark, base_dir)
    return prepare.shuffle_rows(c, seed).select("msg_id", "target", "text", "position")


def train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every export row tagged with its seeded 90/10 split."""
    c = tables.corpus(spark, base_dir)
    return prepare.train_test_split(c, seed).select("msg_id", "target", "text", "split")


def message_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of raw message length and filtered token count."""
    rules = text_rules(spark, base_dir)
    msgs = valid_messages(tables.spread(tables.corpus(spark, base_dir)))
    measures = msgs.select(F.length("text").cast("long").alias("chars"),
                           F.size(rules.filtered_tokens("text")).cast("long").alias("tokens"))
    return profile.length_quantiles(measures)
