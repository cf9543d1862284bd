"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

A text is split into pieces by the vocabulary's pattern. The distinct pieces of
a batch become rows of one token per byte. A recursive query joins neighbours
with the merge table and contracts, in every piece at once, the leftmost pair
of the smallest rank, until no pair is left. Decoding joins ids with the
vocabulary and puts the tokens' bytes together in order.

Each Spark task has an in-process DuckDB of its own with one thread. Pieces of
over MAX_JOINED bytes, where one contraction a pass would take too many passes,
are merged with a heap instead, in the same order.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_JOINED = 64
#: Pieces a task remembers. Half of them are forgotten when it is full: those not seen for longest.
REMEMBERED = 400_000
#: Characters encoded, and tokens decoded, at a time.
ENCODED_AT_ONCE, DECODED_AT_ONCE = 500_000, 250_000

#: A pair is one number, the left token * 65536 + the right one; a piece's best
#: pair is one number too, rank * 256 + place.
CONTRACT = """
WITH RECURSIVE contracted(pass, piece, place, token) AS (
    SELECT 0, piece, place, token FROM byte_tokens
    UNION ALL
    SELECT pass + 1, piece, CASE WHEN place > best % 256 THEN place - 1 ELSE place END,
           CASE WHEN place = best % 256 THEN best // 256 ELSE token END
    FROM contracted JOIN (
        SELECT a.piece, min(rank * 256 + a.place) AS best
        FROM contracted a
        JOIN contracted b ON a.piece * 256 + a.place + 1 = b.piece * 256 + b.place
        JOIN merges ON pair = a.token * 65536 + b.token
        GROUP BY a.piece
    ) USING (piece)
    WHERE place <> best % 256 + 1
)
SELECT piece, token
FROM contracted JOIN (SELECT piece, max(pass) AS pass FROM contracted GROUP BY piece) USING (piece, pass)
ORDER BY piece, place
"""

JOIN_BYTES = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> bytes:
    """A vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder over one vocabulary, for one task."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if rank}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.database, self.tables = None, set()
        self.pattern, self.known, self.older = regex.compile(PATTERN), {}, {}

    def _table(self, name: str, columns: pa.Table) -> None:
        """Create a table at its first use; a task that only encodes or only decodes needs one of two."""
        if self.database is None:
            self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        if name not in self.tables:
            self.database.register("source", columns)
            self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
            self.database.unregister("source")
            self.tables.add(name)

    def rest(self) -> None:
        """Close the database until the next use, so that an idle worker doesn't hold its memory."""
        if self.database is not None:
            self.database.close()
            self.database, self.tables = None, set()

    @functools.cached_property
    def _merges(self) -> pa.Table:
        pairs = [(self.ranks[t[:i]] * 65536 + self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        return pa.table({"pair": np.array([p for p, _ in pairs]), "rank": np.array([r for _, r in pairs])})

    @functools.cached_property
    def _vocabulary(self) -> pa.Table:
        return pa.table({"token": np.array(list(self.ranks.values())), "bytes": [t.hex() for t in self.ranks]})

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet."""
        joined = []
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self.known[piece] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > MAX_JOINED:
                self.known[piece] = self._merge_long(data)
            else:
                joined.append((piece, data))
        if not joined:
            return
        self._table("merges", self._merges)
        lengths = np.array([len(data) for _, data in joined])
        begin = np.cumsum(lengths) - lengths
        self.database.register("byte_tokens", pa.table({
            "piece": np.repeat(np.arange(len(joined)), lengths),
            "place": np.arange(lengths.sum()) - np.repeat(begin, lengths),
            "token": self.bytes[np.frombuffer(b"".join(data for _, data in joined), dtype=np.uint8)]}))
        result = self.database.execute(CONTRACT).fetchnumpy()
        ids = result["token"].astype(np.int32).tobytes()
        cuts = [0, *((np.flatnonzero(np.diff(result["piece"])) + 1) * 4).tolist(), len(ids)]
        for (piece, _), begin, end in zip(joined, cuts[:-1], cuts[1:], strict=True):
            self.known[piece] = ids[begin:end]

    def _merge_long(self, data: bytes) -> bytes:
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        before, after = list(range(-1, len(data) - 1)), [*range(1, len(data)), -1]
        waiting: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                merged = parts[i] + parts[after[i]]
                if merged in self.ranks:
                    heapq.heappush(waiting, (self.ranks[merged], i, merged))

        for i in range(len(data)):
            offer(i)
        while waiting:
            _, i, merged = heapq.heappop(waiting)
            other = after[i]
            if parts[i] is None or other < 0 or len(parts[i]) + len(parts[other]) != len(merged):
                continue
            parts[i], parts[other], after[i] = merged, None, after[other]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = [self.pattern.findall(text) for text in texts]
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        pieces = set(chain.from_iterable(split)).difference(self.known)
        unseen = pieces.difference(self.older)
        self.known.update((piece, self.older[piece]) for piece in pieces - unseen)
        self._learn(list(unseen))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        self._table("vocabulary", self._vocabulary)
        lengths = np.diff(ids.offsets.to_numpy())
        self.database.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(ids)), lengths), "place": np.arange(lengths.sum()), "token": ids.flatten()}))
        found = self.database.execute(JOIN_BYTES).fetchall()
        texts = [b""] * len(ids)
        for text, data in found:
            texts[text] = bytes.fromhex(data)
        return texts


@functools.lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``limit``; a larger row stands alone."""
    share = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(sizes)]
    return zip(cuts[:-1], cuts[1:], strict=True)


def _encoded(own: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text) to (doc_id, ids)."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for begin, end in _slices(np.array([len(t) for t in texts]), ENCODED_AT_ONCE) if texts else ():
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), own.encode(texts[begin:end])],
                                             names=["doc_id", "ids"])


def _decoded(own: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, ids) to (doc_id, ids, data)."""
    for batch in batches:
        ids = batch.column(1)
        for begin, end in _slices(np.diff(ids.offsets.to_numpy()), DECODED_AT_ONCE) if len(ids) else ():
            part = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.decode(part.column(1)), pa.binary())],
                                             names=["doc_id", "ids", "data"])


def _applied(rows: DataFrame, vocabulary: str, steps: list[Callable], columns: str) -> DataFrame:
    """Run the steps one after the other in one Python worker a task."""
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for step in steps:
            batches = step(own, batches)
        yield from batches
        own.rest()

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and the token ids of every text; null and empty texts have no ids.

    ``vocabulary`` is the path of a rank file that the driver can read; tasks
    receive its content. Strings of special tokens are ordinary text. Repeated
    rows give repeated results; columns besides doc_id and text are ignored.
    """
    return _applied(docs.select("doc_id", "text"), vocabulary, [_encoded], "ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encode`` with their texts' bytes in an added column ``data``."""
    return _applied(encoded.select("doc_id", "ids"), vocabulary, [_decoded], "ids array<int>, data binary")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """As ``decode`` after ``encode``, with one Python worker a task instead of two."""
    return _applied(docs.select("doc_id", "text"), vocabulary, [_encoded, _decoded], "ids array<int>, data binary")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its ids (decimal, comma-joined) and decoded bytes."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
