"""Word pairs that belong together, such as product names.

A pair is a phrase if its words follow each other far more often than their
own frequencies explain. Joined into one token, it gets a word vector of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.tokens import explode_tokens

#: A pair's count is lowered by this much, so that rare pairs can't score high by chance.
DISCOUNT = 5
THRESHOLD = 10.0


def neighbours(tokens: Column | str, distance: int = 1) -> Column:
    """The tokens of a list as (first, second), each with the one ``distance`` places after it."""
    column = F.col(tokens) if isinstance(tokens, str) else tokens
    pairs = F.greatest(F.size(column) - distance, F.lit(0))
    return F.zip_with(F.slice(column, 1, pairs), F.slice(column, 1 + distance, pairs),
                      lambda a, b: F.struct(a.alias("first"), b.alias("second")))


def phrases(sentences: DataFrame, threshold: float = THRESHOLD, discount: int = DISCOUNT, tokens_col: str = "tokens") -> DataFrame:
    """Ordered pairs whose score is above ``threshold``, with their counts.

    The score is (together - discount) * N / (count_first * count_second) for N
    tokens in all. Counts are combined before each shuffle, and only pairs
    that can still score meet the word counts.
    """
    counts = sentences.select(explode_tokens(tokens_col)).groupBy("token").agg(F.count("*").alias("n"))
    together = (sentences.select(F.inline(neighbours(tokens_col))).groupBy("first", "second")
                .agg(F.count("*").alias("together")).where(F.col("together") > discount))
    score = ((F.col("together") - discount) * counts.select(F.sum("n")).scalar().cast("double")
             / (F.col("count_first").cast("double") * F.col("count_second")))
    return (together.join(counts.select(F.col("token").alias("first"), F.col("n").alias("count_first")), "first")
            .join(counts.select(F.col("token").alias("second"), F.col("n").alias("count_second")), "second")
            .select("first", "second", "together", "count_first", "count_second", score.alias("score"))
            .where(F.col("score") > threshold))


def _joined(tokens: Column, places: Column) -> Column:
    """The tokens with those at ``places`` joined to the next one, from the left and without overlap."""
    taken = F.aggregate(F.array_sort(places), F.array().cast("array<int>"), lambda done, at: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1) == at - 1), done).otherwise(F.concat(done, F.array(at))))
    kept = F.filter(F.transform(tokens, lambda t, i: F.when(F.array_contains(taken, i), F.concat(t, F.lit("_"), F.get(tokens, i + 1)))
                                .when(~F.array_contains(taken, i - 1), t)), lambda t: t.isNotNull())
    return F.when(F.size(places) > 0, kept).otherwise(tokens)


def join_phrases(sentences: DataFrame, found: DataFrame, key: str, tokens_col: str = "tokens") -> DataFrame:
    """The sentences with their phrases joined by ``_``: reading from the left, a token and the next one.

    ``key`` must tell the sentences apart. Only the places where a phrase
    stands are shuffled, not the sentences' tokens.
    """
    pairs = sentences.select(key, F.posexplode(neighbours(tokens_col)).alias("place", "pair")).select(key, "place", "pair.*")
    places = pairs.join(found.select("first", "second"), ["first", "second"], "left_semi").groupBy(key).agg(
        F.collect_list("place").alias("_places"))
    places_or_none = F.coalesce("_places", F.array().cast("array<int>"))
    return sentences.join(places, key, "left").withColumn(tokens_col, _joined(F.col(tokens_col), places_or_none)).drop("_places")
