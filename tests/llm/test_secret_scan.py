"""Secrets in small texts. All credentials here are made up for the tests."""

import random
import re

from sentiflow.llm import secret_scan

RANDOM_KEY = "q7Rk2ZpX9vLd4TnB8mWs"


def spans(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    return {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}


def plain_base(text):
    """The known forms by plain regular expressions, without any short cut."""
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                        r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [span for *_, span in sorted(found)]


def test_known_forms_equal_plain_patterns(spark):
    draw = random.Random(1)
    parts = ["token", "Secret", "pass", "word", "API_KEY", "apikey", "AKIA", "ABCDEFGH1234", "0123456789abcdef", " ", "=", ":", '"',
             "x", "ſecret", "toKen", "İ", "é", ".", "zzzzzzzz"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(3000)]
    found = spans(spark, *texts)
    for i, text in enumerate(texts):
        base = [s for s in found[i].spans.split(",") if s and not s.startswith("novel")]
        assert base == plain_base(text), text
        assert found[i].n_assign + found[i].n_access + found[i].n_hex == len(base)


def test_random_strings_near_sensitive_words(spark):
    texts = [
        f"The signing key for the build is {RANDOM_KEY} since May.",
        f"Our bus number plate is {RANDOM_KEY} since May.",
        "The access key lives in sys_version_info_3x, see sys_version_info_3x and sys_version_info_3x.",
        f"credential {RANDOM_KEY} again {RANDOM_KEY}",
        f"token = {RANDOM_KEY}",
    ]
    found = spans(spark, *texts)
    at = texts[0].index(RANDOM_KEY)
    assert found[0].spans == f"novel:{at}:{at + len(RANDOM_KEY)}"
    assert found[1].spans == ""
    assert found[2].spans == ""
    assert found[4].spans == f"assign:0:{len(texts[4])}"


def test_random_and_ordinary_strings_differ():
    names = secret_scan.identifier_dictionary()
    draw = random.Random(2)
    for _ in range(200):
        key = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
        assert secret_scan.novelty(key, "def connect(user):\n    ", "\n    return user", names) >= 0.9
    assert secret_scan.novelty("unicodedata_encodings2", "", "", names) < 0.6
    assert secret_scan.novelty(RANDOM_KEY, f"old {RANDOM_KEY} ", "", names) < 0.6


def test_odd_texts(spark):
    found = spans(spark, None, "", "token", "secret " * 20000, "z1" * 50000)
    assert all(r.spans == "" for r in found.values())


def test_redaction_keeps_columns_and_null(spark):
    docs = spark.createDataFrame([(1, f"password: {RANDOM_KEY}!", "x"), (2, None, "y")], "doc_id long, text string, kind string")
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).collect()] == [(1, "<secret>!", "x"), (2, None, "y")]
