"""Deduplication, extraction, cleaning, mixing, encoding and scoring of small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sentiflow.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    line_cleaning,
    mixing,
    near_dedup,
    passages,
    personal_data,
    quality_model,
    queries,
    toxicity,
)
from sentiflow.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, node string, bucket string"


def prose(seed: int, words: int) -> str:
    """Made-up text of random words, a sentence a line."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) + "." for i in range(0, words, 12))


def near(text: str, changes: int) -> str:
    words = text.split(" ")
    for i in range(changes):
        words[7 + 40 * i] = "changed"
    return " ".join(words)


TEXTS = [prose(1, 400), prose(1, 400), prose(1, 400) + " ", near(prose(1, 400), 3), near(prose(1, 400), 9), prose(2, 80),
         None, "", " \t\n", "one", "one", "A b c d e", "a B c d e", "word " * 300, "🙂 é\u0000x", prose(3, 5000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, repeats, a long text, and extra columns whose names operators use inside."""
    rows = [(i, t, None, "ab"[i % 2] if i % 5 else None, None, "x", "y", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[6]], SCHEMA).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_every_operator_takes_empty_tables(spark, docs):
    none = docs.where("false")
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies, passages.repeated_passages, mixing.plan_mix,
                     mixing.mix, line_cleaning.judge_documents, near_dedup.link_near_copies,
                     personal_data.find_personal_data, lambda d: byte_bpe.round_trip(d, queries.default_vocabulary())):
        assert operator(none).count() == 0
    assert html_text.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_exact_copies_keep_the_longest_text(docs):
    got = by_id(exact_dedup.mark_copies(docs))
    assert [got[i].keep_id for i in (0, 1, 2)] == [2, 2, 2] and got[2].kept and got[0].group_size == 4
    assert {got[i].keep_id for i in (6, 7, 8)} == {8}
    assert got[9].text_sha256 == hashlib.sha256(b"one").hexdigest()
    assert exact_dedup.drop_copies(docs).count() == len({re.sub(r"\s", "", t or "") for t in TEXTS})


def test_new_texts_are_grouped_apart_from_known_ones(spark, docs):
    index = exact_dedup.build_index(exact_dedup.digests(docs.where("doc_id < 6")))
    new = spark.createDataFrame([(100, TEXTS[5]), (101, "fresh"), (102, "fre sh")], "doc_id long, text string")
    got = by_id(exact_dedup.mark_new_copies(new, index))
    assert (got[100].keep_id, got[100].kept) == (5, False)
    assert [(got[i].keep_id, got[i].kept) for i in (101, 102)] == [(102, False), (102, True)]


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [prose(seed, 60) for seed in range(40, 44)]
    # Made-up ids: the text under 1 is repeated under 2, next to another text
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (2, texts[2]), (2, texts[3]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        got = [(r.doc_id, r.text) for r in drop(df).collect()]
        assert len(got) == 5
        assert set(got) == {(None, texts[0]), (None, texts[1]), (1, texts[2]), (2, texts[3]), (None, None)}


def test_near_copies_without_ids_are_grouped(spark):
    text = prose(45, 400)
    df = spark.createDataFrame([(None, text), (None, near(text, 3)), (None, prose(46, 80))], "doc_id long, text string")
    assert near_dedup.drop_near_copies(df).count() == 2


def test_near_copies_match_brute_force(docs):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = by_id(near_dedup.link_near_copies(docs))
    assert [got[i].component_id for i in range(len(TEXTS))] == root
    assert [got[i].n_shingles for i in range(len(TEXTS))] == [len(s) for s in sets]


def test_blocks_give_the_same_groups(spark, monkeypatch):
    rows = [(i, near(prose(9, 400), i % 9)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in near_dedup.link_near_copies(df).collect()}
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 7)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK", 2000)
    assert {r.doc_id: r.component_id for r in near_dedup.link_near_copies(df).collect()} == whole


def test_shared_passages_are_found_with_small_edits(spark):
    shared = prose(20, 60).replace("\n", " ")
    rows = [(1, prose(21, 100) + " " + shared), (2, shared.replace(shared.split()[30], "edited") + " " + prose(22, 90)),
            (3, prose(23, 200)), (4, None)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_doc_id) for r in got} == {(2, 1)}
    assert all(abs(r.source_start - r.start_word - 100) < 2 for r in got)


def test_passages_with_an_edit_every_ten_words_are_found(spark):
    rows = []
    for i in range(20):
        shared = prose(100 + i, 60).split()
        edited = ["edited" if at % 10 == 9 else word for at, word in enumerate(shared)]
        rows += [(i, " ".join(prose(200 + i, 90).split() + shared)), (100 + i, " ".join(edited + prose(300 + i, 90).split()))]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_doc_id) for r in got} == {(100 + i, i) for i in range(20)}


def test_every_place_of_a_passage_is_found(spark):
    shared, own = prose(24, 60).split(), [prose(seed, 300).split() for seed in (25, 26, 27)]
    twice = own[0] + shared + own[1] + shared + own[2]
    begun = prose(28, 300).split() + shared[:25] + prose(29, 300).split() + shared
    rows = [(1, " ".join(shared)), (2, " ".join(twice)), (3, " ".join(begun))]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("source_doc_id = 1").collect()
    found = {doc: sorted((r.start_word, r.end_word) for r in got if r.doc_id == doc) for doc in (2, 3)}
    for doc, starts in ((2, (300, 660)), (3, (625,))):
        assert len(found[doc]) == len(starts)
        assert all(at <= first < last <= at + 60 for at, (first, last) in zip(starts, found[doc], strict=True))


def test_copied_passages_have_their_true_ends(spark):
    rows, places = [], set()
    for i in range(20):
        shared = prose(400 + i, 60).split()
        rows += [(i, " ".join(prose(500 + i, 50 + i).split() + shared + prose(600 + i, 40).split())),
                 (100 + i, " ".join(prose(700 + i, 90).split() + shared + prose(800 + i, 30 + i).split()).upper())]
        places.add((100 + i, 90, 150, i, 50 + i, 110 + i))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).drop("seeds").collect()
    assert {tuple(r) for r in got} == places and len(got) == 20


def test_scattered_phrases_are_no_passage(spark):
    phrases, texts = prose(30, 90).split(), []
    for seed in (31, 32):
        own = prose(seed, 120).split()
        texts.append(" ".join(" ".join(phrases[9 * i:9 * i + 9] + own[12 * i:12 * i + 12]) for i in range(10)))
    assert passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).count() == 0


def test_alignment_equals_plain_recursion():
    draw = random.Random(5)
    for _ in range(200):
        pairs = [[[draw.randint(0, 3) for _ in range(draw.randint(0, 14))] for _ in "ab"] for _ in range(3)]
        expected = []
        for a, b in pairs:
            shared = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, j in ((i, j) for i in range(len(a)) for j in range(len(b))):
                shared[i + 1][j + 1] = max(shared[i][j + 1], shared[i + 1][j], shared[i][j] + (a[i] == b[j]))
            expected.append(max(4 * n - i - j for i, row in enumerate(shared) for j, n in enumerate(row)))
        sides = []
        for side in (0, 1):
            counts = np.array([len(pair[side]) for pair in pairs])
            sides.append((np.array([w for pair in pairs for w in pair[side]], dtype=np.int32), np.cumsum(counts) - counts, counts))
        own, source, same = passages.align(*sides)
        assert (4 * same - own - source).tolist() == expected


def test_chain_prefers_order_over_number():
    found = passages.chains(np.array([0, 10, 20, 30]), np.array([100, 5, 120, 130]))
    assert found == [[0, 2, 3], [1]]


def test_articles_lose_furniture_and_host_texts(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class=post><h1>{0} &amp; co</h1><p>Read more stories"
            "<p>{1}<br>end</div><div id='comments'>me too</div><script>if (a<b) x()</script><footer>c</footer>")
    rows = [(i, f"https://site.example/{i}", page.format(f"Title {i}", prose(i, 30))) for i in range(6)]
    rows += [(7, None, "<article><p>no host</p><p> \n </p>tail"), (8, "https://site.example/x", None)]
    got = {r.page_id: r for r in html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].text == "Title 2 & co\n\n" + " ".join(prose(2, 30).split()) + " end"
    assert got[7].text == "no host\n\ntail" and got[8].text == "" and got[2].n_chars == len(got[2].text)


def articles(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_text.extract_articles(df).collect()}


def test_texts_of_one_section_or_layout_are_dropped(spark):
    page = "<body><div class={0}><p>{1}<p>{2}</div>"
    # Made-up site: each section has its own notice, and a few pages of another layout have one more
    rows = [(i, f"https://site.example/{'ab'[i % 2]}/{i}", page.format("post", f"Notice of {'ab'[i % 2]}", f"own {i} " * 9))
            for i in range(40)]
    rows += [(i, f"https://site.example/a/{i}", page.format("gallery", "Pictures", f"own {i} " * 9)) for i in range(40, 44)]
    assert articles(spark, rows) == {i: (f"own {i} " * 9).strip() for i in range(44)}


def test_class_names_never_cut_the_article(spark):
    own = "own words " * 20
    pages = [f"<body class='has-sidebar'><p>{own}<div class=sidebar>links</div>",
             f"<body><figure class='main-image'>photo</figure><p>{own}",
             f"<form class='page with-sidebar'><article><p>{own}</article><div class=ad>buy</div></form>",
             f"<div class='social-story'><p>{own}</div><nav>{'menu ' * 90}</nav>",
             f"<p>{own}<div class=teasers><article>next story</article></div>"]
    got = articles(spark, [(i, None, page) for i, page in enumerate(pages)])
    text = own.strip()
    assert got == {0: text, 1: f"photo\n\n{text}", 2: text, 3: text, 4: f"{text}\n\nnext story"}


def test_titles_and_sections_of_an_article_stay(spark):
    text = "own words " * 20
    pages = [f"<article><div class='article-header'><h1>Title</h1></div><p>{text}</article>",
             f"<article><h1 class='entry-header'>Title</h1><p>{text}</article>",
             f"<article><section class='related-work'>Title</section><p>{text}</article>",
             f"<article><section class='social-history'>Title</section><p>{text}<div class='related-posts'>next</div></article>"]
    got = articles(spark, [(i, None, page) for i, page in enumerate(pages)])
    assert set(got.values()) == {f"Title\n\n{text.strip()}"}


def largest_match(a, b):
    """Nodes that two trees (label, children) share in order, by plain recursion."""
    if a[0] != b[0]:
        return 0
    def rest(i, j):
        if i == len(a[1]) or j == len(b[1]):
            return 0
        return max(rest(i + 1, j), rest(i, j + 1), largest_match(a[1][i], b[1][j]) + rest(i + 1, j + 1))
    return 1 + rest(0, 0)


def test_tree_matching_equals_plain_recursion():
    rng = random.Random(3)

    def grow(depth):
        return rng.choice((5, 6)), [grow(depth - 1) for _ in range(rng.randint(0, 3))] if depth else []

    def shape(tree):
        return [tree[0], *(sign for child in tree[1] for sign in shape(child)), html_text.END]

    matcher = html_text.TreeMatcher()
    for _ in range(300):
        a, b = (5, grow(3)[1]), (5, grow(3)[1])
        page, reference = (matcher.tree(shape(t), [], set()) for t in (a, b))
        matcher.match(page, reference)
        assert matcher._matched(page, reference)[0] == largest_match(a, b)


def test_constant_texts_meet_in_order():
    page = html_text.blocks("<ul><li>Home<li>About</ul><p>own<p>Home<ul><li>Home</ul>")
    other = html_text.blocks("<ul><li>Home<li>About</ul><p>theirs")
    matcher, constant = html_text.TreeMatcher(), set(page[2]) & set(other[2])
    trees = [matcher.tree(shape, keys, constant) for _, shape, keys, *_ in (page, other)]
    assert matcher.match(*trees) == [0, 1]
    deep = html_text.blocks("<div>" * 5000 + "end")
    assert matcher.match(matcher.tree(deep[1], deep[2], set()), trees[1]) == []


def test_mix_reaches_targets_and_repeats_rows(spark):
    rows = [(i, "w " * 10, "big" if i < 3000 else "small" if i < 3300 else None) for i in range(3600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(df).cache()
    # weights 1, 2 and 3; both small sources stop at three times their 3000 words, the big one takes the rest
    assert {r.target for r in plan.select("target").distinct().collect()} == {9000.0, 18000.0}
    big, small = (plan.where(w).agg(F.sum("taken")).first()[0] for w in ("doc_id < 3000", "doc_id >= 3000"))
    assert abs(big - 18000) < 1500 and small == 18000
    assert mixing.mix(df).count() * 10 == mixing.plan_mix(df).agg(F.sum("taken")).first()[0]


def test_lines_and_repeats(docs):
    got = by_id(line_cleaning.judge_documents(docs))
    assert (got[13].n_words, got[13].n_repeat_words, got[13].base_failed) == (300, 300, True)
    assert got[5].kept and got[6].n_words == 0 and got[6].base_failed


def test_menus_and_notices_go_line_by_line(spark):
    story = "A heading\n\nThe first sentence of a story ends here.\nShort one.\nNo end"
    texts = {0: (story, story), 1: (f"Home\nAbout us\nContact\nLog in\n\n{story}", f"\n{story}"),
             2: (f"{story}.\nAlle Rechte vorbehalten 2031\nTous droits réservés", f"{story}."),
             3: ("Home | News | Sports | More\nstay.", "stay."), 4: (None, None), 5: ("", "")}
    df = spark.createDataFrame([(i, raw, 1) for i, (raw, _) in texts.items()], "doc_id long, text string, lines int")
    assert {r.doc_id: r.text for r in line_cleaning.clean_lines(df).collect()} == {i: clean for i, (_, clean) in texts.items()}
    menu = "\n".join(f"Entry {i}" for i in range(30))
    long = spark.createDataFrame([(1, menu), (2, menu.replace("\n", ".\n") + "."), (3, "word\n" * 200_000)], "doc_id long, text string")
    kept = {r.doc_id: (r.kept, r.kept_text) for r in line_cleaning.judge_documents(long).collect()}
    assert kept[1] == (False, 0.0) and kept[2] == (True, 1.0) and not kept[3][0]


def test_personal_data_spans():
    # Made-up personal data: addresses of example domains, a test card number, an invented account.
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111, +1 (555) 010-9999 IBAN: DE89 3704 0044 0532 0130 00"
    found = [(k, text[a:b]) for k, a, b in personal_data.finder()(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("account", "DE89 3704 0044 0532 0130 00")]


def test_account_numbers_end_where_they_should():
    # Made-up accounts: a sample number with the next word in capitals, one wrong digit, numbers that run on.
    cases = {"IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF": "DE89 3704 0044 0532 0130 00", "iban GB82WEST12345698765432.": "GB82WEST12345698765432",
             "IBAN DE88 3704 0044 0532 0130 00": None, "IBAN DE89370400440532013000X": None, "IBAN ZZ00 1234 1234": None,
             "ssn 123-456-789x": None, "SSN: 123-45-6789, born": "123-45-6789", "iban": None}
    for text, account in cases.items():
        assert [text[a:b] for kind, a, b in personal_data.finder()(text) if kind == "account"] == [account] * bool(account), text


def test_base_spans_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = [int(c) for c in text if "0" <= c <= "9"]
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0,
                "phone": lambda: 8 <= len(digits) <= 15}[kind]()

    draw = random.Random(9)
    parts = ["@", ".", "a", "b-c", "1", "25", "4111 1111 1111 111", "1", "+", " ", "-", "(", "é", "10.0.0.", "iban", "//", "٣"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        expected = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        assert [s for s in personal_data.finder()(text) if s[0] in plain] == expected, text


def test_extra_columns_may_have_any_name(spark):
    """Columns that the operators use inside don't clash with those of the table, and missing ids don't skew a mix."""
    rows = [(None, f"word{i} " * 10, "s", "x", "y", "z", 1) for i in range(400)] + [(1, "a " * 4000, "t", "x", "y", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, seed string, draw_id string, label int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    plan = mixing.plan_mix(docs).where("doc_id IS NULL").agg(F.sum("taken"), F.max("target")).first()
    assert abs(plan[0] - plan[1]) < 0.1 * plan[1]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.label for r in labelled_sample(docs, labels, "quality", F.lit(True), 5).collect()] == [1]


def test_tokens_equal_the_tokenizer_library():
    ranks = byte_bpe.read_ranks(queries.default_vocabulary())
    codec = byte_bpe.Codec(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [t or "" for t in TEXTS] + ["a" * 3000, "!?" * 50, " " * 200 + "x", "<|endoftext|>"]
    ids = codec.encode(texts)
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]


def test_additive_model_learns_interactions():
    draw = np.random.default_rng(0)
    x = draw.uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert set(quality_model.fit(x, np.ones(3000)).score(x) > 0.5) == {True}


def test_network_gradients_match_differences():
    weights, draw = toxicity.new_weights(), np.random.default_rng(1)
    x, y = draw.normal(size=(4, 5, toxicity.INPUTS)), np.array([0.0, 1, 1, 0])
    for name, slope in toxicity.gradients(weights, x, y)[1].items():
        at = tuple(0 for _ in slope.shape)
        ends = []
        for step in (1e-5, -1e-5):
            moved = {**weights, name: weights[name].copy()}
            moved[name][at] += step
            ends.append(toxicity.gradients(moved, x, y)[0])
        assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-7


def test_held_out_accuracy(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for query, label in ((queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")):
        held = query(spark, base).where("held_out").join(labels, "doc_id")
        assert held.where(F.col("predicted") == F.col(label)).count() >= 0.9 * held.count()
