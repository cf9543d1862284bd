"""Line-first cleaning of documents with SQL expressions only.

Each line is judged: lines full of stray marks, navigation menus and short
boilerplate notices are removed. Menus come as one line with signs between the
entries, or as several short lines in a row that no punctuation ends; a single
line of that kind is a heading and stays. Blank lines end a menu. A document is then rejected when it
loses too much of its text that way, when it is too short, or when too many of
its words lie in passages that it repeats.

Everything is a column expression over one row, so documents never shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import NON_SPACE_CLASS, SPACE_CLASS, words

WINDOW = 8
MIN_WORDS = 20
#: Largest share of words in repeated windows, in percent.
MAX_REPEATED = 30
#: Smallest share of a document's characters that clean lines must hold.
MIN_KEPT_TEXT = 0.5
#: Runs of marks that prose does not hold, and how many a line may have per word.
STRAY_MARKS = r"[#*$%&<>|~^=_]{2,}|[!?]{2,}"
MAX_MARKS_PER_WORD = 0.25
#: Signs between the entries of a menu, and how many a line may have per word.
MENU_SIGNS = r" [|>•·»›/] "
MAX_SIGNS_PER_WORD = 0.15
#: A line of up to ENTRY_WORDS words without one of these marks at its end may be a menu entry;
#: MENU_LINES of them in a row are a menu.
END_MARKS = r"""[.,:;!?…"'”’»)\]]\s*$"""
ENTRY_WORDS, MENU_LINES = 4, 3
#: Phrases of page notices in English, German, French and Spanish; a line of up to NOTICE_WORDS words with one is removed.
NOTICES = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "accept cookies",
    "uses cookies", "enable javascript", "subscribe to our newsletter", "skip to content", "lorem ipsum",
    "click here to", "share this article",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "cookies akzeptieren", "verwendet cookies",
    "javascript aktivieren", "newsletter abonnieren", "zum inhalt springen", "artikel teilen",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "accepter les cookies",
    "utilise des cookies", "activer javascript", "abonnez-vous à notre newsletter", "aller au contenu", "partager cet article",
    "todos los derechos reservados", "política de privacidad", "condiciones de uso", "aceptar cookies", "utiliza cookies",
    "activar javascript", "suscríbete a nuestro boletín", "saltar al contenido", "compartir este artículo")
NOTICE_WORDS = 25


def worded(lines_: Column) -> Column:
    """The lines that have a word."""
    return F.filter(lines_, lambda line: line.rlike(NON_SPACE_CLASS))


def _spaced_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def menu_entries(lines_: Column) -> Column:
    """For each line, whether it is as short and open-ended as a menu entry."""
    return F.transform(lines_, lambda line: (_spaced_words(line) <= ENTRY_WORDS) & line.rlike(NON_SPACE_CLASS) & ~line.rlike(END_MARKS))


def clean_only(lines_: Column, entries: Column) -> Column:
    """The lines that pass every rule; ``entries`` is a stored column of their ``menu_entries``."""
    def in_menu(i: Column) -> Column:
        runs = [[F.coalesce(F.get(entries, i + at), F.lit(False)) for at in range(first, first + MENU_LINES)]
                for first in range(1 - MENU_LINES, 1)]
        return reduce(or_, [reduce(and_, run) for run in runs])

    return F.filter(lines_, lambda line, i: clean_line(line) & ~in_menu(i))


def clean_line(line: Column) -> Column:
    """Whether a line by itself passes the punctuation, navigation and boilerplate rules."""
    count = _spaced_words(line)
    marks = F.regexp_count(line, F.lit(STRAY_MARKS))
    signs = F.regexp_count(line, F.lit(MENU_SIGNS))
    notice = (count <= NOTICE_WORDS) & F.lower(line).rlike("|".join(NOTICES))
    return (marks <= count * MAX_MARKS_PER_WORD) & (signs <= count * MAX_SIGNS_PER_WORD) & ~notice


def _total_length(lines_: Column) -> Column:
    return F.aggregate(lines_, F.lit(0).cast("long"), lambda total, line: total + F.length(line))


def _windows(words_: Column) -> Column:
    """A hash of each run of WINDOW words, by its first word."""
    return F.when(F.size(words_) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words_) - WINDOW + 1),
        lambda i: F.xxhash64(F.slice(words_, i, F.lit(WINDOW))))).otherwise(F.array().cast("array<bigint>"))


def _repeated_starts(ordered: Column) -> Column:
    """From (hash, start) sorted by hash, the starts of windows found twice or more."""
    def repeated(x: Column, i: Column) -> Column:
        before = F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"]
        after = F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False))
        return ((i > 0) & before) | after

    return F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["start"]))


def _covered(starts: Column) -> Column:
    """Words that lie in at least one of the windows with these ascending starts."""
    begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(starts, begin, lambda state, start: F.struct(
        start.alias("last"), (state["words"] + F.least(F.lit(WINDOW), start - state["last"])).alias("words")),
        lambda state: state["words"])


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its text statistics and the verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, and kept_text (share of the characters
    in lines that pass). Null text counts as empty: no words, base_failed.
    Repeated rows give repeated results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        words(F.col("text")).alias("words"),
        F.split("text", "\n").alias("lines"),
        F.length(F.regexp_replace("text", SPACE_CLASS + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    hashed = parts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "lines",
        menu_entries(F.col("lines")).alias("entries"),
        _windows(F.col("words")).alias("windows"))
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
    counted = ordered.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size(worded(F.col("lines"))) - F.size(F.array_distinct(worded(F.col("lines"))))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(
            _covered(_repeated_starts(F.col("ordered")))).cast("long").alias("n_repeat_words"),
        (_total_length(worded(clean_only(F.col("lines"), F.col("entries"))))
         / F.greatest(_total_length(worded(F.col("lines"))), F.lit(1)))
        .alias("kept_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("kept_text") >= MIN_KEPT_TEXT)).alias("kept"), "kept_text")


def clean_lines(docs: DataFrame) -> DataFrame:
    """The documents with only their clean lines left; null text stays null."""
    every = docs.select(F.struct("*").alias("document"), F.split("text", "\n").alias("lines"))
    judged = every.select("document", "lines", menu_entries(F.col("lines")).alias("entries"))
    text = F.array_join(clean_only(F.col("lines"), F.col("entries")), "\n")
    return judged.select(F.col("document").withField("text", text).alias("document")).select("document.*")
