"""The message cleaner, as native Spark column expressions.

Every step is a function from Column to Column, so the cleaner runs inside the
JVM on tables and streams alike, with no Python in the per-row path. Null text
stays null through every step.

Cleaning order (``clean_text``):

1. lower-case, then the rewrite rules: contractions, emoticons, slang;
2. drop tokens that are wholly a simple web address;
3. ASCII punctuation other than ``-`` and ``@`` becomes a space;
4. decimal digits are deleted;
5. runs of spaces collapse to one;
6. tokens holding ``@`` are dropped;
7. message stop words are dropped (case-sensitive);
8. characters up to U+0020 are trimmed from both ends.

Tokens are always separated by U+0020 only; tabs and newlines stay inside
tokens.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions.rules import Rule

# A token that is wholly a simple web address: optional scheme, optional
# "www" plus any one character, a name, a dot, a top-level name, then any
# number of path segments of letters, digits or '#', each with an optional
# closing slash.
URL_TOKEN = r"\A((https?|ftp|smtp)://)?(www[\s\S])?[a-z0-9]+\.[a-z]+(/[a-zA-Z0-9#]+/?)*\z"

# ASCII punctuation except '-' and '@'.
PUNCTUATION = r"""[!"#$%&'()*+,./:;<=>?\[\\\]^_`{|}~]"""

# Characters up to U+0020, trimmed from both ends of a cleaned message.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# A rule matches its key between two characters that are not ASCII letters;
# both neighbours are consumed.
NOT_LETTER = "[^A-Za-z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_quote(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def java_replacement(text: str) -> str:
    """Escape a literal for a Java regex replacement string."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def rule_pattern(key: str) -> str:
    return NOT_LETTER + java_quote(key) + NOT_LETTER


RULE_TYPE = "array<struct<key:string,pattern:string,text:string,kind:string,replacement:string>>"


def rules_literal(rules: list[Rule]) -> Column:
    """The rules as one literal array of structs, in application order.

    Each struct holds the key, its regular expression, the padded and
    escaped replacement text, the kind and the replacement word. The array is
    written as one JSON literal; Catalyst folds ``from_json`` of a literal
    into a constant, so the plan carries a single literal value.
    """
    payload = [{"key": r.key, "pattern": rule_pattern(r.key), "text": java_replacement(" " + r.replacement + " "),
                "kind": r.kind, "replacement": r.replacement} for r in rules]
    return F.from_json(F.lit(json.dumps(payload)), RULE_TYPE)


def lowercase(c: Column | str) -> Column:
    """Unicode lower case, each character by itself; length, digits, punctuation and emoji are kept.

    The two capitals that ``lower`` treats by context or turns into two
    characters, U+0130 and U+03A3, are replaced before.
    """
    single = F.replace(F.replace(_col(c), F.lit("\u0130"), F.lit("i")), F.lit("\u03a3"), F.lit("\u03c3"))
    return F.lower(single)


def _bind(x: Column, body) -> Column:
    """Evaluate ``x`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions are evaluated without common-subexpression
    elimination, so an input used by many tests inside one is bound first.
    """
    return F.transform(F.array(x), body)[0]


def _always_candidates(rules: list[Rule]) -> set[int]:
    """Rules that can fire on what an earlier rule has inserted.

    A new place for a key (without spaces) can only lie inside an earlier
    rule's replacement, since replacements are inserted padded with spaces.
    Such rules, and keys holding a space, are always tried.
    """
    inserted, out = "", set()
    for i, r in enumerate(rules):
        if " " in r.key or re.search(NOT_LETTER + re.escape(r.key) + NOT_LETTER, inserted):
            out.add(i)
        inserted += f" {r.replacement} "
    return out


def _longest_word(key: str) -> str:
    """The longest run of ASCII letters in a key; empty for keys of signs and digits only."""
    return max(re.findall("[A-Za-z]+", key), key=len, default="")


def _candidate_rules(x: Column, rules: list[Rule]) -> Column:
    """The rules that can fire on a text, in application order.

    No letter stands next to a key where its rule fires, so each run of
    letters in the key is a whole run of letters in the text. The text's runs
    are looked up among those of the keys. Keys without letters are searched
    for in the text, and rules that must always be tried are added. The rule
    fold below visits only these few rules.
    """
    always, by_word, others = _always_candidates(rules), {}, []
    for i, r in enumerate(rules):
        word = _longest_word(r.key)
        if word and i not in always:
            by_word.setdefault(word, []).append(i)
        else:
            others.append({"at": i, "key": r.key, "always": i in always})
    text = F.coalesce(x, F.lit(""))
    searched = F.from_json(F.lit(json.dumps(others)), "array<struct<at:int,key:string,always:boolean>>")
    places = F.filter(searched, lambda r: r["always"] | text.contains(r["key"]))["at"]
    if by_word:
        places_of = F.from_json(F.lit(json.dumps(by_word)), "map<string,array<int>>")
        words = F.filter(F.regexp_extract_all(text, F.lit("[A-Za-z]+"), F.lit(0)), lambda w: w.isin(list(by_word)))
        places = F.sort_array(F.array_distinct(F.concat(places, F.flatten(F.transform(words, lambda w: places_of[w])))))
    return F.transform(places, lambda i: rules_literal(rules)[i])


def rewrite(c: Column | str, rules: list[Rule]) -> Column:
    """Apply rewrite rules one after another, each to the previous result.

    Each rule replaces, left to right without overlap, every occurrence of its
    key that has a non-ASCII-letter character directly on both sides; the
    match, neighbours included, becomes the replacement padded with one space
    on each side. A key at the very start or end of the text never matches.
    Only the rules whose key occurs in the text (or can be produced by an
    earlier replacement) are folded over; a ``contains`` guard skips the
    regular expression when an earlier rule has removed the key again.
    """
    x = _col(c)
    if not rules:
        return x
    return _bind(x, lambda v: F.aggregate(
        _candidate_rules(v, rules), v,
        lambda acc, r: F.when(acc.contains(r["key"]),
                              F.regexp_replace(acc, r["pattern"], r["text"])).otherwise(acc)))


def rewrite_with_hits(c: Column | str, rules: list[Rule]) -> Column:
    """As ``rewrite``, also recording which rules fired and how often.

    Returns ``struct<text string, hits array<struct<rule_key, kind,
    replacement, n>>>`` where ``n`` counts the occurrences a rule replaced at
    its own turn. Only rules that fired appear in ``hits``.
    """
    hit_type = "array<struct<rule_key:string,kind:string,replacement:string,n:int>>"
    x = _col(c)
    if not rules:
        return F.struct(x.alias("text"), F.array().cast(hit_type).alias("hits"))
    def step(acc: Column, r: Column) -> Column:
        n = F.when(acc["text"].contains(r["key"]),
                   F.regexp_count(acc["text"], r["pattern"])).otherwise(F.lit(0))
        fired = F.coalesce(n > 0, F.lit(False))
        return F.struct(
            F.when(fired, F.regexp_replace(acc["text"], r["pattern"], r["text"]))
             .otherwise(acc["text"]).alias("text"),
            F.when(fired, F.concat(acc["hits"], F.array(F.struct(
                r["key"].alias("rule_key"), r["kind"].alias("kind"),
                r["replacement"].alias("replacement"), n.cast("int").alias("n")))))
             .otherwise(acc["hits"]).alias("hits"))

    return _bind(x, lambda v: F.aggregate(
        _candidate_rules(v, rules), F.struct(v.alias("text"), F.array().cast(hit_type).alias("hits")), step))


def apply_lexicons(c: Column | str, rules: list[Rule]) -> Column:
    """Lower-case, then contractions, emoticons and slang in that order.

    ``rules`` must already be in application order (see ``order_rules``).
    Replacements are not lower-cased again, so an inserted ``I`` stays.
    """
    return rewrite(lowercase(c), rules)


def _tokens(c: Column) -> Column:
    # Trailing U+0020 spaces are removed first, then the text is split at
    # every single space; empty tokens between repeated spaces are kept.
    return F.split(F.rtrim(c), " ")


def drop_tokens(c: Column | str, drop) -> Column:
    """Split at single spaces, drop tokens where ``drop(token)`` holds, rejoin."""
    return F.array_join(F.filter(_tokens(_col(c)), lambda t: ~drop(t)), " ")


def remove_urls(c: Column | str) -> Column:
    # An address holds a dot; few tokens do.
    return drop_tokens(c, lambda t: t.contains(".") & t.rlike(URL_TOKEN))


def strip_punctuation(c: Column | str) -> Column:
    """Each ASCII punctuation character except '-' and '@' becomes one space."""
    return F.regexp_replace(_col(c), PUNCTUATION, " ")


def strip_digits(c: Column | str) -> Column:
    """Delete every Unicode decimal digit, leaving no gap."""
    return F.regexp_replace(_col(c), r"\p{Nd}", "")


def collapse_spaces(c: Column | str) -> Column:
    """Each run of two or more U+0020 spaces becomes one; other white space stays."""
    return F.regexp_replace(_col(c), " {2,}", " ")


def remove_mentions(c: Column | str) -> Column:
    """Drop every token holding '@' anywhere."""
    return drop_tokens(c, lambda t: t.contains("@"))


def remove_stop_words(c: Column | str, words: list[str]) -> Column:
    """Drop tokens exactly equal (case-sensitive) to a listed word."""
    if not words:
        return drop_tokens(c, lambda t: F.lit(False))
    return drop_tokens(c, lambda t: t.isin(list(words)))


def trim_control(c: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def before_stop_words(c: Column | str, rules: list[Rule]) -> Column:
    """The cleaner's steps up to the stop words, which cost most of its time; the ends aren't trimmed yet."""
    x = apply_lexicons(c, rules)
    x = remove_urls(x)
    x = strip_punctuation(x)
    x = strip_digits(x)
    x = collapse_spaces(x)
    return remove_mentions(x)


def clean_keep_stop_words(c: Column | str, rules: list[Rule]) -> Column:
    """The cleaner without the stop-word step."""
    return trim_control(before_stop_words(c, rules))


def clean_text(c: Column | str, rules: list[Rule], message_stop_words: list[str]) -> Column:
    """The production message cleaner."""
    return trim_control(remove_stop_words(before_stop_words(c, rules), message_stop_words))


def tokenize(c: Column | str, rules: list[Rule], message_stop_words: list[str]) -> Column:
    """Clean a message and split it at single spaces.

    Text that cleans to nothing gives one empty token; null text gives an
    empty list, so downstream embedding never sees a null.
    """
    cleaned = clean_text(c, rules, message_stop_words)
    return F.coalesce(F.split(cleaned, " "), F.array().cast("array<string>"))


def filter_stop_tokens(tokens: Column | str, token_stop_words: list[str]) -> Column:
    """Drop tokens whose lower-cased form is on the list (compared lower-cased).

    Order, repeats and original case of the kept tokens are preserved, and the
    empty token is kept.
    """
    lowered = sorted({w.lower() for w in token_stop_words})
    t = _col(tokens)
    if not lowered:
        return t
    return F.filter(t, lambda x: ~F.lower(x).isin(lowered))


def join_tokens(tokens: Column | str) -> Column:
    """Render a token list as one space-separated string; never null."""
    return F.coalesce(F.array_join(_col(tokens), " "), F.lit(""))


def vector_to_string(values: Column | str) -> Column:
    """Render numbers as ``[0.5,1.0E-5]``: shortest round-trip digits, plain
    decimal from 0.001 up to 10,000,000 and scientific notation otherwise."""
    v = _col(values)
    # Adding 0.0 turns a negative zero into 0.0.
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: (x.cast("double") + 0.0).cast("string")), ","),
                    F.lit("]"))
