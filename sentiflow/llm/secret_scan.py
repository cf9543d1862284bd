"""Find credentials: known forms, and strings that nothing around them explains.

Known forms are found by pattern: values assigned to names such as ``token``
(``assign``), cloud access key ids (``access``) and long hexadecimal strings
(``hex``). Other secrets have no form, but two marks: they stand near words
such as "credential", and they are random. Randomness is measured by
compression. A Zstandard compressor is primed with a dictionary of common
identifiers and with the text on both sides of a candidate; the bytes that the
candidate adds to the compressed text are its novelty. Ordinary names and
repeated values are found in the dictionary and cost little, a random key
costs a byte a character (``novel``).
"""

from __future__ import annotations

import builtins
import functools
import hashlib
import keyword
import re
import sys
from collections.abc import Callable

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import map_rows

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_VALUE, ACCESS_LENGTH = 8, 16
#: Every match of ASSIGN holds one of these in lower case.
ASSIGNED = ("passw", "secret", "token", "api")

#: Words that make their surroundings sensitive.
SENSITIVE = ("password", "passphrase", "passcode", "secret", "token", "credential", "private", "signature",
             "authorization", "bearer", "apikey", "api key", "api-key", "api_key", "access key", "access_key", "accesskey",
             "signing key", "encryption key", "license key", "webhook")
#: A candidate begins at most so many characters after a sensitive word.
REACH = 48
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=0-9-]*[A-Za-z])(?=[+/_=A-Za-z-]*[0-9])[A-Za-z0-9+/_=-]{12,}")
#: Characters on each side of a candidate that prime the compressor.
SURROUNDINGS = 512
#: Least compressed bytes a character of a novel string.
NOVELTY = 0.95

Span = tuple[str, int, int]


def identifier_dictionary() -> bytes:
    """Names that code is full of: keywords, built-in names, module names, methods of common types."""
    names = {*keyword.kwlist, *dir(builtins), *sys.stdlib_module_names}
    for kind in (str, bytes, dict, list, set, int, Exception):
        names.update(dir(kind))
    return " ".join([*sorted(names), *SENSITIVE]).encode()


_FAST = dict(compression_level=5, window_log=16, hash_log=13, chain_log=13, min_match=3, strategy=zstandard.STRATEGY_LAZY,
             write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(candidate: str, before: str, after: str, identifiers: bytes) -> float:
    """Compressed bytes that a candidate adds for each of its characters.

    The text just before the candidate is compressed with it: a block of its
    own would be too short for the compressor to use small matches.
    """
    primer = identifiers + f"{after}\n{before}".encode("utf-8", "replace")
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_FAST),
        dict_data=zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    start = before[-64:].encode("utf-8", "replace")
    return (len(compressor.compress(start + candidate.encode())) - len(compressor.compress(start))) / len(candidate)


def base_spans(text: str) -> list[Span]:
    """Spans of the known forms, by start, then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@functools.cache
def _sensitive() -> re.Pattern:
    return re.compile("|".join(sorted(map(re.escape, SENSITIVE), key=len, reverse=True)), re.ASCII | re.IGNORECASE)


def novel_spans(text: str, taken: list[Span], identifiers: bytes) -> list[Span]:
    """Random-looking strings near sensitive words, outside the spans ``taken``."""
    found, done = [], 0
    for cue in _sensitive().finditer(text):
        for run in RUN.finditer(text, max(cue.end(), done), cue.end() + REACH):
            match = CANDIDATE.match(text, run.start())  # whole, also where the reach ends within it
            if not match:
                continue
            start, end = match.span()
            done = end
            free = all(end <= begin or start >= stop for _, begin, stop in taken)
            if free and novelty(match[0], text[max(0, start - SURROUNDINGS):start], text[end:end + SURROUNDINGS],
                                identifiers) >= NOVELTY:
                found.append(("novel", start, end))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _finder(identifiers: bytes) -> Callable[[str], tuple[list[Span], list[Span]]]:
    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = base_spans(text)
        return base, in_order(base + novel_spans(text, base, identifiers))

    return find


def find_secrets(docs: DataFrame, identifiers: bytes | None = None) -> DataFrame:
    """One row per document with its spans of secrets.

    Returns doc_id, a count per known form, the SHA-256 of the known forms'
    list, and all spans as ``kind:start:end`` (code points, end exclusive)
    joined by commas. ``identifiers`` replaces the default dictionary, for
    example by the names of one's own code. Null text counts as empty and has
    no spans. Repeated rows give repeated results; columns besides doc_id and
    text are ignored.
    """
    names = identifier_dictionary() if identifiers is None else identifiers

    def start():
        find = _finder(names)

        def row(doc_id, text):
            base, spans = find(text or "")
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            return doc_id, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return row

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string", start)


def redact_secrets(docs: DataFrame, identifiers: bytes | None = None) -> DataFrame:
    """The documents with every secret replaced by ``<secret>``, all columns kept."""
    names = identifier_dictionary() if identifiers is None else identifiers

    @F.udf("string", useArrow=True)
    def cleaned(text):
        if text is None:
            return None
        out, end = [], 0
        for _, start, stop in _finder(names)(text)[1]:
            if start >= end:
                out += [text[end:start], "<secret>"]
            end = max(end, stop)
        return "".join(out) + text[end:]

    return docs.withColumn("text", cleaned("text"))
