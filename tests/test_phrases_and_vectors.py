"""Phrases, error bars and factorised word vectors against direct computations on small data."""

import math
from collections import Counter

import numpy as np
import pytest

from sentiflow.functions.cleaner import text_rules
from sentiflow.ml import cooccurrence
from sentiflow.ml.scoring import with_tokens
from sentiflow.operators import error_bars, phrases
from sentiflow.plans import training
from sentiflow.sources import tables


@pytest.fixture(scope="module")
def sentences(spark, small):
    rows = training.labelled_split(tables.corpus(spark, small))
    return with_tokens(rows, text_rules(spark, small)).select("tokens").persist()


def test_phrases_equal_a_plain_count(spark, sentences):
    # made-up sentences with a planted phrase, a word that pairs with itself, and short ones
    planted = spark.createDataFrame([(["big", "apple", "ha", "ha", "ha"],)] * 12 + [([],), ([""],), (["apple"],)], "tokens array<string>")
    everything = sentences.unionByName(planted)
    lists = [r.tokens for r in everything.collect()]
    single, double = Counter(t for x in lists for t in x), Counter(p for x in lists for p in zip(x, x[1:]))
    total = single.total()
    expected = {p: (n, single[p[0]], single[p[1]], (n - 5) * total / (single[p[0]] * single[p[1]])) for p, n in double.items()}
    expected = {p: v for p, v in expected.items() if v[3] > 10}
    found = {(r.first, r.second): tuple(r)[2:] for r in phrases.phrases(everything).collect()}
    assert found.keys() == expected.keys() and ("big", "apple") in found
    assert all(found[p] == pytest.approx(expected[p]) for p in found)


def test_joining_phrases(spark):
    rows = [(1, ["a", "b", "a", "b", "b"]), (2, ["ha"] * 5), (3, []), (4, [""]), (5, ["b", "a"])]
    found = spark.createDataFrame([("a", "b"), ("b", "b"), ("ha", "ha")], "first string, second string")
    joined = phrases.join_phrases(spark.createDataFrame(rows, "id int, tokens array<string>"), found, "id")
    assert {r.id: r.tokens for r in joined.collect()} == {
        1: ["a_b", "a_b", "b"], 2: ["ha_ha", "ha_ha", "ha"], 3: [], 4: [""], 5: ["b", "a"]}


def test_vectors_come_close_to_the_best_approximation(spark, sentences):
    lists = [r.tokens for r in sentences.collect()]
    words = sorted({t for x in lists for t in x})
    number = {w: i for i, w in enumerate(words)}
    n = np.zeros((len(words), len(words)))
    for x in lists:
        for i, a in enumerate(x):
            for b in x[i + 1:i + 6]:
                n[number[a], number[b]] += 1
                n[number[b], number[a]] += 1
    with np.errstate(divide="ignore", invalid="ignore"):
        m = np.nan_to_num(np.maximum(np.log(n * n.sum() / np.outer(n.sum(1), n.sum(1))), 0), neginf=0, posinf=0)
    best = np.sort(np.linalg.eigvalsh(m))[::-1][:15]
    rows = cooccurrence.fit_vectors(sentences).collect()
    assert sorted(r.word for r in rows) == words
    vectors = np.array([r.vector for r in sorted(rows, key=lambda r: number[r.word])])
    gain = (m**2).sum() - ((m - vectors @ vectors.T)**2).sum()
    assert gain >= 0.97 * (np.maximum(best, 0)**2).sum()


def test_error_bars_match_known_spread(spark):
    # made-up predictions: the first model is right on 80 % of 2,000 lines, the second on 70 %
    rows = [(i, m, float(i % 2), float(i % 2 if i % 10 < right else 1 - i % 2)) for i in range(2000) for m, right in (("a", 8), ("b", 7))]
    pairs = spark.createDataFrame(rows, "line_no long, model string, label double, prediction double")
    found = {(r.model, r.metric): r for r in error_bars.error_bars(pairs).collect()}
    assert len(found) == 2 * len(error_bars.METRICS)
    for model, share in (("a", 0.8), ("b", 0.7)):
        row, spread = found[model, "accuracy"], 1.96 * math.sqrt(share * (1 - share) / 2000)
        assert row.value == pytest.approx(share)
        assert row.low == pytest.approx(share - spread, abs=0.3 * spread)
        assert row.high == pytest.approx(share + spread, abs=0.3 * spread)
    assert found["a", "accuracy"].best_share > 0.99
    again = error_bars.error_bars(pairs.repartition(5)).collect()
    assert {(r.model, r.metric): r for r in again} == found


def test_intervals_cover_the_true_value():
    """Over 300 simulated hold-out sets, the 95 % range of a share holds its true value about 95 % of the time."""
    draw, covered = np.random.default_rng(0), 0
    for run in range(300):
        right = draw.random(400) < 0.75
        counts = error_bars.poisson_draws(np.arange(run * 400, run * 400 + 400), 400, 7)
        low, high = np.percentile((counts * right[:, None]).sum(axis=0) / counts.sum(axis=0), [2.5, 97.5])
        covered += low <= 0.75 <= high
    assert 0.91 <= covered / 300 <= 0.98
