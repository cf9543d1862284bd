"""Word vectors from counts of neighbouring words, for vocabularies of any size.

Two words are associated if they stand near each other more often than chance
would have it; the strength is the positive part of their pointwise mutual
information. The association matrix has a row for every word, and the vectors
are its best approximation by ``size`` values a word: the dot product of two
vectors approximates the words' association.

The matrix and the vectors are tables, and no step holds the vocabulary on one
machine. The leading eigenvectors come from subspace iteration: the basis, one
short row a word, is joined to the matrix and summed per word, again and
again. Only products of the basis with itself, a few dozen rows and columns,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.phrases import neighbours
from sentiflow.operators.tokens import explode_tokens
from sentiflow.session import stored

WINDOW = 5
ITERATIONS = 6


def associations(sentences: DataFrame, window: int = WINDOW, tokens_col: str = "tokens") -> DataFrame:
    """(a, b, strength) of all ordered word pairs with a positive association."""
    near = F.flatten(F.array(*[neighbours(tokens_col, distance) for distance in range(1, window + 1)]))
    one_way = sentences.select(F.inline(near)).groupBy("first", "second").agg(F.count("*").alias("n"))
    both = one_way.unionByName(one_way.select(F.col("second").alias("first"), F.col("first").alias("second"), "n"))
    counts = stored(both.groupBy(F.col("first").alias("a"), F.col("second").alias("b")).agg(F.sum("n").alias("n")), "word-pairs")
    words = counts.groupBy("a").agg(F.sum("n").cast("double").alias("n_a"))
    total = words.select(F.sum("n_a")).scalar()
    strength = F.log(F.col("n") * total / (F.col("n_a") * F.col("n_b")))
    return (counts.join(words, "a").join(words.select(F.col("a").alias("b"), F.col("n_a").alias("n_b")), "b")
            .select("a", "b", strength.alias("strength")).where("strength > 0"))


def _applied(matrix: DataFrame, basis: DataFrame, width: int) -> DataFrame:
    """The product of the association matrix and a basis of (word, row)."""
    sums = [F.sum(F.col("strength") * F.col("row")[i]) for i in range(width)]
    return (matrix.join(basis.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.array(*sums).alias("row")))


def _turned(rows: DataFrame, turn: np.ndarray, column: str = "row", out: str = "row") -> DataFrame:
    """Each word's row multiplied by a small matrix."""
    def multiply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame({"word": part.word, out: list(np.stack(part[column]) @ turn)})

    return rows.select("word", column).mapInPandas(multiply, f"word string, {out} array<double>")


def _products(rows: DataFrame, left: str, right: str, width: int) -> np.ndarray:
    """The sum over all words of left row times right row, a width by width matrix."""
    def multiply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for part in parts:
            if len(part):
                total += np.stack(part[left]).T @ np.stack(part[right])
        yield pd.DataFrame({"at": range(width * width), "value": total.ravel()})

    parts = rows.select(left, right) if left != right else rows.select(left)
    sums = parts.mapInPandas(multiply, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas().value.to_numpy().reshape(width, width)


def _orthonormal(products: np.ndarray) -> np.ndarray:
    """The small matrix that makes a basis with these products orthonormal; directions without length become zero."""
    sizes, turn = np.linalg.eigh(products)
    scale = np.where(sizes > sizes.max(initial=0) * 1e-12, 1 / np.sqrt(np.maximum(sizes, 1e-300)), 0)
    return turn * scale


def fit_vectors(sentences: DataFrame, size: int = 15, window: int = WINDOW, iterations: int = ITERATIONS,
                tokens_col: str = "tokens") -> DataFrame:
    """One row (word, vector) for every token of the sentences, however rare.

    Words without any positive association get the zero vector. The result
    depends on the sentences only, but for rounding.
    """
    width = 2 * size + 10  # room for negative directions and for the next best ones
    matrix = stored(associations(sentences, window, tokens_col), "associations")
    words = matrix.select(F.col("a").alias("word")).distinct()
    start = F.array(*[F.xxhash64("word", F.lit(i)) / float(2**63) for i in range(width)])
    basis = stored(words.withColumn("row", start), "basis")
    for _ in range(iterations):
        turned = _turned(_applied(matrix, basis, width), _orthonormal(_products(basis, "row", "row", width)))
        basis = stored(turned, "basis")
    basis = stored(_turned(basis, _orthonormal(_products(basis, "row", "row", width))), "basis")
    image = stored(basis.join(_applied(matrix, basis, width).withColumnRenamed("row", "image"), "word"), "basis-image")
    inner = _products(image, "row", "image", width)
    values, directions = np.linalg.eigh((inner + inner.T) / 2)
    best = np.argsort(-values)[:size]
    vectors = _turned(basis, directions[:, best] * np.sqrt(np.maximum(values[best], 0)), out="vector")
    every = sentences.select(explode_tokens(tokens_col)).select(F.col("token").alias("word")).distinct()
    return every.join(vectors, "word", "left").select(
        "word", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))
