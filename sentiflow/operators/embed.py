"""Message embeddings from a word-vector table, and embedding diagnostics.

A message's features are the position-wise sum of its tokens' vectors divided
by the number of all its tokens, known or not; a message with no known token
(or no token) gets the zero vector. This is the averaging a Word2Vec model
applies, expressed as a distributed join so the vocabulary can be any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.tokens import explode_tokens

# Vocabularies up to this many vector values (about 256 MB of doubles), or
# this many words for a word-only lookup, are broadcast to the token join;
# larger ones are shuffle-joined, where adaptive execution splits hot tokens.
BROADCAST_VALUES = 32_000_000
BROADCAST_WORDS = 2_000_000


def vector_size(vectors: DataFrame, vector_col: str = "vector") -> int:
    """The embedding width, read from the table (one scalar to the driver)."""
    row = vectors.agg(F.max(F.size(vector_col)).alias("d")).first()
    return int(row["d"] or 0)


def _vocabulary(vectors: DataFrame, word_col: str, vector_col: str, dim: int) -> DataFrame:
    vocab = vectors.select(F.col(word_col).alias("_word"), F.col(vector_col).alias("_vec"))
    n = vocab.count()
    return F.broadcast(vocab) if n * max(dim, 1) <= BROADCAST_VALUES else vocab


def embed_messages(messages: DataFrame, vectors: DataFrame, key: str, dim: int | None = None,
                   tokens_col: str = "tokens", out: str = "features",
                   word_col: str = "word", vector_col: str = "vector") -> DataFrame:
    """Average word vectors per message; unknown tokens count as zeros.

    ``key`` must identify a message uniquely. Tokens are exploded, joined to
    the vocabulary and summed per position; the sums are partially
    aggregated on the map side, so roughly one row per message crosses the
    shuffle. Output: ``key`` and ``out`` (``array<double>`` of ``dim`` values).
    """
    d = dim if dim is not None else vector_size(vectors, vector_col)
    vocab = _vocabulary(vectors, word_col, vector_col, d)
    tokens = messages.select(F.col(key), explode_tokens(tokens_col, "_tok", outer=True))
    joined = tokens.join(vocab, (tokens["_tok"] == vocab["_word"]) & (tokens["_tok"] != ""), "left")
    sums = [F.sum(F.coalesce(F.col("_vec")[i].cast("double"), F.lit(0.0))).alias(f"_s{i}") for i in range(d)]
    grouped = joined.groupBy(key).agg(F.count("_tok").alias("_n"), *sums)
    n = F.col("_n").cast("double")
    features = F.array(*[F.when(n > 0, F.col(f"_s{i}") / n).otherwise(F.lit(0.0)) for i in range(d)])
    return grouped.select(F.col(key), features.alias(out))


def vocabulary_coverage(messages: DataFrame, vectors: DataFrame, key: str,
                        tokens_col: str = "tokens", word_col: str = "word") -> DataFrame:
    """Per message: tokens (repeats counted), known tokens, and their share."""
    vocab = vectors.select(F.col(word_col).alias("_word")).distinct()
    vocab = F.broadcast(vocab) if vocab.count() <= BROADCAST_WORDS else vocab
    tokens = messages.select(F.col(key), explode_tokens(tokens_col, "_tok", outer=True))
    joined = tokens.join(vocab, tokens["_tok"] == vocab["_word"], "left")
    grouped = joined.groupBy(key).agg(F.count("_tok").cast("int").alias("n_tokens"),
                                      F.count("_word").cast("int").alias("n_known"))
    return grouped.withColumn(
        "known_share",
        F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")).otherwise(F.lit(None).cast("double")))


def _nearest_in_blocks(k: int):
    """For two blocks of words, each word's k nearest in the other block (or in its own, for one block)."""
    def search(group: pd.DataFrame) -> pd.DataFrame:
        mine = group[group.block == group["first"]]
        other = group[group.block == group["second"]]
        rows = []
        for words, others in [(mine, other)] + [(other, mine)] * bool((group["first"] != group["second"]).any()):
            names = others.word.tolist()
            matrix = np.array([np.asarray(v, dtype=np.float64) for v in others.vector])
            norms = np.linalg.norm(matrix, axis=1)
            for word, vector in zip(words.word, words.vector, strict=True):
                scale = norms * np.linalg.norm(vector)
                near = np.divide(matrix @ vector, scale, out=np.zeros(len(names)), where=scale > 0)
                # every word at least as near as the k-th best, ties and the word itself included
                least = np.partition(near, len(near) - k - 1)[len(near) - k - 1] if len(near) > k + 1 else -np.inf
                best = sorted((-near[i], names[i]) for i in np.flatnonzero(near >= least) if names[i] != word)[:k]
                rows += [(word, name, -distance) for distance, name in best]
        return pd.DataFrame(rows, columns=["word", "neighbor", "similarity"])

    return search


def similar_words(vectors: DataFrame, k: int = 5, word_col: str = "word", vector_col: str = "vector",
                  block_words: int = 4096) -> DataFrame:
    """Each word's k nearest other words by cosine similarity.

    Exact search in blocks: words are dealt to blocks of about ``block_words``,
    every two blocks meet in one task, and a task returns the k nearest words
    it saw for each of its words. The best k of those remain.
    """
    vocab = vectors.select(F.col(word_col).alias("word"), F.col(vector_col).alias("vector"))
    blocks = -(-vocab.count() // block_words) or 1
    paired = (vocab.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    found = (paired.select("first", "second", "block", "word", "vector").groupBy("first", "second")
             .applyInPandas(_nearest_in_blocks(k), "word string, neighbor string, similarity double"))
    order = Window.partitionBy("word").orderBy(F.desc("similarity"), "neighbor")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
