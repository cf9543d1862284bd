"""Exact deduplication through a minimal perfect hash of known texts.

Two texts are equal when they are identical after all white space (U+0020 and
U+0009 to U+000D) is deleted. ``build_index`` turns the distinct digests of a
corpus into a minimal perfect hash: digests are dealt to small buckets, and
each bucket stores the multiplier that sends its k digests to the slots
0..k-1 without a clash, so n digests fill exactly n slots. A slot holds the
full digest and the locator of the row that stays. ``look_up`` sends each row
to its one slot and compares all 32 bytes there: a match is a repeat of a
known text, anything else is a text the index has never seen.

The index is an ordinary table of buckets. Rows meet it in a join, which Spark
splits where one text holds a large share of all rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sentiflow.llm.text import SPACE_CLASS, stored

#: Mean digests per bucket. Seed search takes about k^k / k! tries for k digests.
KEYS_PER_BUCKET = 4
PRIME = 2**31 - 1


def digests(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the text's length in code points, its SHA-256 without white space, and ``others``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.length(text).cast("long").alias("length"),
        F.unhex(F.sha2(F.regexp_replace(text, SPACE_CLASS + "+", ""), 256)).alias("digest"), *others)


def _word(digest: Column, at: int) -> Column:
    """31 bits of a digest, read from its hexadecimal form at a character offset."""
    return F.conv(F.substring(F.hex(digest), at, 8), 16, 10).cast("long").bitwiseAND(F.lit(PRIME))


def _position(first: Column, second: Column, seed: Column, size: Column) -> Column:
    return (first + second * seed) % F.lit(PRIME) % size


@F.pandas_udf(LongType())
def _seed(first: pd.Series, second: pd.Series) -> pd.Series:
    """Per bucket, the smallest multiplier that gives every digest its own slot."""
    def search(a: np.ndarray, b: np.ndarray) -> int:
        size, start, step = len(a), 0, 64
        slots = np.arange(size)[:, None]
        while start < PRIME:
            seeds = np.arange(start, start + step, dtype=np.int64)
            taken = (a[:, None] + b[:, None] * seeds) % PRIME % size
            free = np.flatnonzero((np.sort(taken, axis=0) == slots).all(axis=0))
            if len(free):
                return int(seeds[free[0]])
            start, step = start + step, min(step * 4, 65536)
        raise ValueError("two different digests agree in 62 bits; use other digest words")

    return pd.Series([search(np.asarray(a, np.int64), np.asarray(b, np.int64))
                      for a, b in zip(first, second, strict=True)], dtype="int64")


def build_index(history: DataFrame) -> DataFrame:
    """Minimal perfect hash over the distinct digests of ``digests`` rows.

    Returns one row per bucket: bucket, buckets (their number), seed, and
    slots, an array of (digest, keep_id, group_size). Of equal texts the row
    with the most code points stays, then the smallest doc_id (null last).
    """
    winner = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    distinct = stored(
        history.groupBy("digest").agg(winner.alias("winner"), F.count("*").alias("group_size"))
        .select("digest", F.col("winner.doc_id").alias("keep_id"), "group_size"), "distinct-texts")
    buckets = max(1, -(-distinct.count() // KEYS_PER_BUCKET))
    entry = F.struct(_word(F.col("digest"), 1).alias("first"), _word(F.col("digest"), 9).alias("second"),
                     "digest", "keep_id", "group_size")
    grouped = (distinct.groupBy(_bucket(F.lit(buckets)).alias("bucket"))
               .agg(F.collect_list(entry).alias("entries"))
               .withColumn("seed", _seed("entries.first", "entries.second")))
    size = F.size("entries").cast("long")
    placed = F.array_sort(F.transform("entries", lambda e: F.struct(
        _position(e["first"], e["second"], F.col("seed"), size).alias("position"),
        e["digest"].alias("digest"), e["keep_id"].alias("keep_id"), e["group_size"].alias("group_size"))))
    return stored(grouped.select("bucket", F.lit(buckets).cast("long").alias("buckets"), "seed",
                                 placed.alias("slots")), "perfect-hash")


def _bucket(buckets: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), buckets.cast("long"))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add keep_id, group_size and ``known`` to ``digests`` rows.

    A row whose slot holds another digest is not known; its keep_id and
    group_size are null.
    """
    head = index.select("buckets").head()
    buckets = head["buckets"] if head else 1
    slot = F.get("slots", _position(_word(F.col("digest"), 1), _word(F.col("digest"), 9), F.col("seed"),
                                    F.size("slots").cast("long")).cast("int"))
    found = (rows.withColumn("bucket", _bucket(F.lit(buckets)))
             .join(index.drop("buckets"), "bucket", "left").withColumn("slot", slot))
    known = F.coalesce(F.col("slot.digest") == F.col("digest"), F.lit(False))
    return found.select(*rows.columns, known.alias("known"),
                        F.when(known, F.col("slot.keep_id")).alias("keep_id"),
                        F.when(known, F.col("slot.group_size")).alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Null text counts as empty, so all empty, blank and null texts form one
    group. Rows repeated in full share a doc_id and are marked alike; an
    empty table gives an empty result. Columns besides doc_id and text are
    ignored.
    """
    rows = stored(digests(docs), "text-digests")
    return _marked(look_up(rows, build_index(rows)))


def mark_new_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """As ``mark_copies`` for a new delivery against the index of an older corpus.

    Texts the index knows are repeats of its rows and none of them stays;
    their group_size counts the older corpus. Texts it does not know are
    grouped among themselves.
    """
    rows = stored(look_up(stored(digests(docs), "text-digests"), index), "looked-up")
    fresh = rows.where(~F.col("known")).select("doc_id", "length", "digest")
    repeats = _marked(rows.where("known")).withColumn("kept", F.lit(False))
    return repeats.unionByName(_marked(look_up(fresh, build_index(fresh))))


def _marked(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns: the one that ``mark_copies`` keeps.

    Documents are told apart by doc_id and text together, so missing or
    repeated ids lose no text.
    """
    rows = stored(digests(docs), "text-digests")
    staying = (look_up(rows, build_index(rows)).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("digest", F.col("doc_id").alias("staying_id")).agg(F.max("length").alias("longest")))
    text = digests(docs.select("doc_id", "text", F.struct("*").alias("document")), "document")
    return (text.join(staying.withColumnRenamed("digest", "staying_digest"),
                      (F.col("digest") == F.col("staying_digest")) & (F.col("length") == F.col("longest"))
                      & F.col("doc_id").eqNullSafe(F.col("staying_id")), "left_semi")
            .dropDuplicates(["digest"]).select("document.*"))
