"""The cleaner on hand-traced examples, including null, empty and blank text."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import text as X
from sentiflow.functions.cleaner import text_rules
from sentiflow.functions.rules import Rule, order_rules

# Example messages made up for the test: (input, cleaner keeping stop words,
# production cleaner); None where not pinned.
CASES = [
    ("@someone while the bakery is closed", "while the bakery is closed", None),
    ("@user @user thanks for #lyft", "thanks for lyft", None),
    ("we won!!! love the land!!!", "we won love the land", None),
    ("i love u take with u all the time", "i love you take with you all the time", None),
    ("[3/4] cheap train seats and long queues", "cheap train seats and long queues", None),
    ("look here https://test.com", "look here", None),
    ("lol that was fun lol", "lol that was fun lol", "lol fun lol"),
    ("nice day :)", "nice day", "nice day"),
    ("nice :) day", "nice happy day", "nice happy day"),
    ("see u u soon", "see you u soon", "see u soon"),
    ("hi @u there", "hi you there", "hi"),
    ("un ré mineur", "un are mineur", "un mineur"),
    ("well i'm late", "well I am late", "well I late"),
    ("so it's cold", "so it has it is cold", "cold"),
    ("well idk man", "well I don t know man", "well I know man"),
    ("done.next step", "step", "step"),
    ("see http://a.b.com/x?y=1 ok", "see http a b com x y ok", "see http b com x ok"),
    ("@big_cat hello", "cat hello", "cat hello"),
    ("mail bob@site.org today", "mail org today", "mail org today"),
    ("open 9-5 on 3rd", "open - on rd", "open - rd"),
    ("fish &amp; chips", "fish amp chips", "fish amp chips"),
    ("this isn't good", "this is not good", "good"),
    ("@only", "", ""),
    ("we can't go", "we cannot go", "cannot go"),
    ("", "", ""),
    ("   ", "", ""),
    ("\ttab\tinside  ", "tab\tinside", "tab\tinside"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def rules(spark, small):
    return text_rules(spark, small)


def test_cleaners_on_examples(spark, rules):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    out = df.select(X.clean_keep_stop_words("text", rules.rules).alias("keep"),
                    X.clean_text("text", rules.rules, rules.message_stop_words).alias("clean")).collect()
    for (text, keep, clean), row in zip(CASES, out):
        assert row["keep"] == keep, text
        if clean is not None:
            assert row["clean"] == clean, text


def test_tokens_of_empty_and_null(spark, rules):
    df = spark.createDataFrame([("@only",), (None,), ("we can't go",)], "text string")
    out = df.select(rules.tokens("text").alias("t"), rules.filtered_tokens("text").alias("f")).collect()
    assert out[0]["t"] == [""] and out[0]["f"] == [""]
    assert out[1]["t"] == [] and out[1]["f"] == []
    assert out[2]["t"] == ["cannot", "go"] and out[2]["f"] == ["go"]


def test_rules_never_fire_at_edges_and_consume_delimiters(spark):
    # Made-up rules for the test.
    rules = order_rules([Rule("slang", "u", "you"), Rule("slang", "g", "good"), Rule("slang", "g2g", "got to go")])
    assert [r.key for r in rules] == ["g2g", "g", "u"]
    df = spark.createDataFrame([("u there",), ("see u u soon",), ("x g2g y",), ("a\nu\nb",)], "text string")
    got = [r[0] for r in df.select(X.rewrite("text", rules)).collect()]
    assert got == ["u there", "see you u soon", "x got to go y", "a you b"]


def test_rule_introduced_by_earlier_replacement(spark):
    # Made-up rules: the first inserts the key of the second.
    rules = [Rule("contraction", "zz", "qq yy qq"), Rule("slang", "yy", "why")]
    df = spark.createDataFrame([("a zz b",)], "text string")
    assert df.select(X.rewrite("text", rules)).first()[0] == "a qq why qq b"


def test_only_rules_whose_words_occur_are_tried(spark, rules):
    # Made-up messages: letters of many keys occur inside other words.
    df = spark.createDataFrame([("our king runs through burning grounds",), ("see u soon",)], "text string")
    tried = df.select(F.transform(X._candidate_rules(F.col("text"), rules.rules), lambda r: r["key"]).alias("k")).collect()
    assert [r.k for r in tried] == [[], ["u"]]


def test_steps_keep_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    steps = [X.lowercase("text"), X.remove_urls("text"), X.strip_punctuation("text"), X.strip_digits("text"),
             X.collapse_spaces("text"), X.remove_mentions("text"), X.remove_stop_words("text", ["a"])]
    assert all(v is None for v in df.select(*steps).first())


def test_url_tokens(spark):
    df = spark.createDataFrame([("http://ex.org/a1 #news",), ("www.x.com/~me ok",), ("ftp://a1.io/",), ("https://www.a1.io/x/y#z/",),
                                ("HTTP://EX.ORG",)], "text string")
    got = [r[0] for r in df.select(X.remove_urls("text")).collect()]
    assert got == ["#news", "www.x.com/~me ok", "ftp://a1.io/", "", "HTTP://EX.ORG"]


def test_digits_of_any_script_and_punctuation(spark):
    df = spark.createDataFrame([("a١٢b 3rd",), ('x"y_z-w@v',)], "text string")
    out = df.select(X.strip_digits("text"), X.strip_punctuation("text")).collect()
    assert out[0][0] == "ab rd"
    assert out[1][1] == "x y z-w@v"


def test_vector_to_string(spark):
    df = spark.createDataFrame([([0.5, 1.0e-5, -2.5e-4, 0.0, 1.0e7, 9999999.0, 0.001, -0.0],)], "v array<double>")
    assert df.select(X.vector_to_string("v")).first()[0] == \
        "[0.5,1.0E-5,-2.5E-4,0.0,1.0E7,9999999.0,0.001,0.0]"


def test_join_tokens(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), ([""],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(X.join_tokens("t")).collect()] == ["a b", "", "", ""]


def test_lower_case_keeps_every_character(spark):
    # Made-up words with the two capitals whose lower case depends on context or length.
    row = spark.createDataFrame([("\u0130ZM\u0130R \u039f\u0394\u039f\u03a3",)], "text string").select(X.lowercase("text")).first()
    assert row[0] == "izmir \u03bf\u03b4\u03bf\u03c3"
