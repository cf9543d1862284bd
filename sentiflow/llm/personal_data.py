"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
schemes such as ``https://`` and words that announce an identifier. From each
anchor a small parser expands to the span's boundaries and checks it: domain
labels for an e-mail address, part values for an IP address, a Luhn sum for a
card number, digit counts for a phone number. Text without anchors costs only
the automaton's pass.

Kinds found: ``email``, ``ip``, ``card``, ``phone``, ``account`` (an identifier
that follows a cue such as "IBAN" or "account no.") and ``login`` (user name and
password inside an address). Spans of one kind never overlap; a candidate that
fails its check is passed over as a whole.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import map_rows

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")

#: Words that announce an account or identity number.
CUES = ("iban", "account number", "account no", "acct no", "passport no", "social security number", "ssn")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may stand between a cue and its number.
GAP = re.compile(r"[ \t]*[.:#=]?[ \t]*")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){5,}+(?![A-Za-z0-9])")
INTERNATIONAL = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9])+")
#: Characters of an international bank account number by country.
ACCOUNT_LENGTHS = {country: int(length) for country, length in re.findall("([A-Z]{2})([0-9]{2})", """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27
    GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27
    MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23
    TN24 TR26 UA29 VA22 VG24 XK20""")}
LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@[A-Za-z0-9-])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def account_end(text: str, at: int) -> int | None:
    """Where the account number that begins at ``at`` ends, or None if there is no valid one.

    An international number has its country's length and the right check
    digits; any other has six digits at least. Neither runs on into more
    letters or digits.
    """
    if match := NUMBER.match(text, at):
        return match.end()
    match = INTERNATIONAL.match(text, at)
    places = [i for i in range(at, match.end()) if text[i] != " "][:ACCOUNT_LENGTHS.get(text[at:at + 2], 0)] if match else []
    if not places or len(places) < ACCOUNT_LENGTHS[text[at:at + 2]] or text[places[-1] + 1:places[-1] + 2].isalnum():
        return None
    number = "".join(text[i] for i in places[4:] + places[:4])
    return places[-1] + 1 if int("".join(str(int(c, 36)) for c in number)) % 97 == 1 else None


def anchors() -> ahocorasick.Automaton:
    """Automaton over all anchors; a match yields the anchor's kind and length."""
    automaton = ahocorasick.Automaton()
    for kind, texts in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("scheme", SCHEMES)):
        for text in texts:
            automaton.add_word(text, (kind, len(text)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.title(), cue.capitalize()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


@functools.cache
def finder() -> Callable[[str], list[Span]]:
    """A function from text to spans (kind, start, end) in code points, by kind, then start."""
    automaton = anchors()

    def find(text: str) -> list[Span]:
        found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        after = dict.fromkeys(KINDS, 0)  # where the next candidate of a kind may begin

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            after[kind] = end
            if valid:
                found[kind].append((kind, start, end))

        for last, (anchor, length) in automaton.iter(text):
            at = last - length + 1
            if anchor == "0":
                if at >= after["ip"]:
                    if match := ADDRESS.match(text, at):
                        take("ip", at, match.end(), all(int(p[-4:]) <= 255 and not p[:-4].strip("0")
                                                        for p in match[0].split(".")))
                    else:
                        after["ip"] = DIGITS.match(text, at).end()
                if at >= after["card"]:
                    if match := CARD.match(text, at):
                        digits = re.sub("[ -]", "", match[0])
                        take("card", at, match.end(), 16 <= len(digits) <= 19 and luhn(digits))
                    else:
                        after["card"] = at + 1
            elif anchor == "@":
                start = at
                while start > after["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at and (match := DOMAIN.match(text, at + 1)):
                    take("email", start, match.end(), True)
            elif anchor == "+":
                if at >= after["phone"] and (match := PHONE.match(text, at)):
                    take("phone", at, match.end(), 8 <= len(re.sub("[^0-9]", "", match[0])) <= 15)
            elif anchor == "cue":
                bounded = at == 0 or not text[at - 1].isalnum()
                begin = GAP.match(text, last + 1).end()
                if bounded and at >= after["account"] and (end := account_end(text, begin)):
                    take("account", begin, end, True)
            elif at >= after["login"] and (match := LOGIN.match(text, last + 1)):
                take("login", match.start(), match.end(), True)
        return [span for kind in KINDS for span in found[kind]]

    return find


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its spans of personal data.

    Returns doc_id, a count per base kind, the SHA-256 of the base spans'
    list, and all spans as ``kind:start:end`` joined by commas. Null text
    counts as empty and has no spans. Repeated rows give repeated results;
    columns besides doc_id and text are ignored.
    """
    def start():
        find = finder()

        def row(doc_id, text):
            spans = find(text or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            return doc_id, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return row

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                    "base_sha256 string, spans string", start)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, all columns kept."""
    @F.udf("string", useArrow=True)
    def cleaned(text):
        if text is None:
            return None
        out, end = [], 0
        for kind, start, stop in sorted(finder()(text), key=lambda s: (s[1], -s[2])):
            if start >= end:
                out += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join(out) + text[end:]

    return docs.withColumn("text", cleaned("text"))
