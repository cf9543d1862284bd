"""Embedding and nearest words against hand-computed and brute-force answers."""

import itertools
import math

import pytest

from sentiflow.operators import embed


@pytest.fixture(scope="module")
def vectors(spark):
    # Made-up two-dimensional vectors for the test.
    return spark.createDataFrame([("good", [1.0, 0.0]), ("day", [0.0, 2.0]), ("", [5.0, 5.0])],
                                 "word string, vector array<double>")


def test_average_counts_unknown_tokens(spark, vectors):
    msgs = spark.createDataFrame([(1, ["good", "day"]), (2, ["good", "unknown"]), (3, ["unknown"]), (4, []),
                                  (5, None), (6, ["good", "good", "day", "x"])],
                                 "id int, tokens array<string>")
    got = {r.id: r.features for r in embed.embed_messages(msgs, vectors, key="id", dim=2).collect()}
    assert got[1] == [0.5, 1.0]
    assert got[2] == [0.5, 0.0]
    assert got[3] == [0.0, 0.0]
    assert got[4] == [0.0, 0.0]
    assert got[5] == [0.0, 0.0]
    assert got[6] == [0.5, 0.5]


def test_coverage(spark, vectors):
    msgs = spark.createDataFrame([(1, ["good", "x", "good"]), (2, [])], "id int, tokens array<string>")
    got = {r.id: r for r in embed.vocabulary_coverage(msgs, vectors, key="id").collect()}
    assert (got[1].n_tokens, got[1].n_known) == (3, 2) and got[1].known_share == pytest.approx(2 / 3)
    assert got[2].n_tokens == 0 and got[2].known_share is None


def test_similar_words_brute_force(spark, small):
    from sentiflow.sources import tables
    vecs = tables.word_vectors(spark, small)
    rows = vecs.collect()
    got = {(r.word, r.rank): (r.neighbor, r.similarity) for r in embed.similar_words(vecs, k=5).collect()}

    def cos(a, b):
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        return sum(x * y for x, y in zip(a, b)) / (na * nb) if na > 0 and nb > 0 else 0.0

    for w in rows[:40]:
        ranked = sorted(((cos(w.vector, v.vector), v.word) for v in rows if v.word != w.word),
                        key=lambda t: (-t[0], t[1]))[:5]
        for rank, (sim, word) in enumerate(ranked, start=1):
            assert got[(w.word, rank)][0] == word
            assert got[(w.word, rank)][1] == pytest.approx(sim, abs=1e-12)


def test_similar_words_ties(spark):
    # Made-up vectors: three identical directions tie exactly.
    df = spark.createDataFrame([("a", [1.0, 0.0]), ("c", [2.0, 0.0]), ("b", [3.0, 0.0]), ("z", [0.0, 0.0])],
                               "word string, vector array<double>")
    got = [(r.neighbor, r.rank) for r in embed.similar_words(df, k=2).where("word = 'a'").orderBy("rank").collect()]
    assert got == [("b", 1), ("c", 2)]
    assert list(itertools.islice(got, 1))


def test_shuffle_join_path_gives_the_same_features(spark, vectors, monkeypatch):
    msgs = spark.createDataFrame([(1, ["good", "day"]), (2, ["good", "unknown", "good"]), (3, [])],
                                 "id int, tokens array<string>")
    broadcast = {r.id: r.features for r in embed.embed_messages(msgs, vectors, key="id", dim=2).collect()}
    monkeypatch.setattr(embed, "BROADCAST_VALUES", 0)
    shuffled = embed.embed_messages(msgs, vectors, key="id", dim=2)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "AdaptiveSparkPlan" in plan
    assert {r.id: r.features for r in shuffled.collect()} == broadcast
