"""Ranked lexical search with blocks of similar documents and exact bounds.

A text's terms are its runs of letters and digits, A to Z in lower case. A term
counts for a document by its weight (rare terms weigh more) and by a share
that grows with its occurrences and shrinks with the document's length; the
score is the sum over the terms of an item. All of it is integer arithmetic,
so ranks do not depend on the order of additions.

The index is spread over Spark's partitions, each holding some documents as
vectors of term scores. Within a partition, the posting list of a term is cut
into blocks of documents that resemble each other, and each block stores the
largest score of every term among its documents. The sum of these values over
an item's terms is an upper bound for all documents of the block. A search
goes through the item's posting lists, the most valuable first, and looks into a
block only if its bound reaches the tenth best score found so far. It ends
when the terms that are left could not lift any new document that far. Nothing
else is left out, so results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.text import stored

#: Documents of one partition that are indexed and searched together.
SHARD_DOCUMENTS = 8192
#: Documents of a posting list that a block holds on average.
BLOCK_DOCUMENTS = 32
#: Values that describe a document when its likeness to others is judged.
SKETCH_SIZE = 16
#: Items searched in one pass over the index; more items take more passes.
ITEMS_AT_ONCE = 20_000

NO_ID = 2**63 - 1

#: Bytes of a term stay (A to Z as a to z), all others become spaces.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def document_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, its number of terms, and the numbers and occurrences of those in ``vocabulary``.

    Documents without any term are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            ids, lengths, found, times, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = Counter(terms(text.as_py()))
                if counts:
                    ids.append(doc_id)
                    lengths.append(counts.total())
                    shared = counts.keys() & numbers.keys()
                    found.extend(map(numbers.__getitem__, shared))
                    times.extend(map(counts.__getitem__, shared))
                    ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                names=["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Shard:
    """The index over some documents of one task, built as far as searches need it."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, scores: np.ndarray, size: int) -> None:
        self.ids, self.terms, self.scores, self.size = ids, terms, scores, size
        self.ends, self.begins = ends[1:], ends[:-1]
        self.owners = np.repeat(np.arange(len(ids)), np.diff(ends))
        order = np.argsort(terms, kind="stable")
        self.postings = self.owners[order]
        self.lists = np.searchsorted(terms[order], np.arange(size + 1))
        self.best = np.zeros(size, dtype=np.int64)
        np.maximum.at(self.best, terms, scores)
        # a random projection keeps similar vectors close to each other
        signs = np.random.default_rng(5).choice(np.array([-1.0, 1.0]), (size, SKETCH_SIZE))
        self.sketch = np.stack([np.bincount(self.owners, weights=scores * signs[terms, i], minlength=len(ids))
                                for i in range(SKETCH_SIZE)], axis=1)
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple] = {}

    def entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' vector entries, and where each document's begin among them."""
        sizes = self.ends[documents] - self.begins[documents]
        starts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.begins[documents] - starts, sizes), starts

    def summarised(self, term: int) -> tuple:
        """The blocks of a term's posting list: documents, where blocks begin, and their summaries."""
        if term not in self.blocks:
            documents = self.postings[self.lists[term]:self.lists[term + 1]]
            count = -(-len(documents) // BLOCK_DOCUMENTS)
            centres = self.sketch[documents[np.linspace(0, len(documents) - 1, count).astype(int)]]
            block = (self.sketch[documents] @ centres.T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            documents, block = documents[order], block[order]
            begins = np.flatnonzero(np.diff(block, prepend=-1))
            number = np.cumsum(np.diff(block, prepend=block[:1]) != 0)
            places, _ = self.entries(documents)
            keys = np.repeat(number, self.ends[documents] - self.begins[documents]) * self.size + self.terms[places]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            firsts = np.flatnonzero(np.diff(keys, prepend=-1))
            largest = np.maximum.reduceat(self.scores[places][order], firsts)
            rows, columns = np.divmod(keys[firsts], self.size)
            self.blocks[term] = documents, np.append(begins, len(documents)), np.searchsorted(rows, np.arange(len(begins))), columns, largest
        return self.blocks[term]

    def search(self, item: np.ndarray, top: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The k best of ``top`` and this shard's documents, as (-score, doc_id) in ascending order."""
        item = item[self.best[item] > 0]
        item = item[np.argsort(-self.best[item], kind="stable")]
        left = np.cumsum(self.best[item][::-1])[::-1]  # the most that a document without earlier terms can score
        wanted = np.zeros(self.size, dtype=np.int64)
        wanted[item] = 1
        seen = np.zeros(len(self.ids), dtype=bool)
        for term, most in zip(item.tolist(), left.tolist(), strict=True):
            least = -top[-1][0] if len(top) == k else 1
            if most < least:
                break
            documents, begins, rows, columns, largest = self.summarised(term)
            bounds = np.add.reduceat(largest * wanted[columns], rows)
            inside = np.repeat(bounds >= least, np.diff(begins))
            candidates = documents[inside & ~seen[documents]]
            if not len(candidates):
                continue
            seen[candidates] = True
            places, starts = self.entries(candidates)
            scores = np.add.reduceat(self.scores[places] * wanted[self.terms[places]], starts)
            good = np.flatnonzero(scores >= least)
            if len(good) > k:
                order = np.lexsort((self.ids[candidates[good]], -scores[good]))
                good = good[order[:k]]
            top = sorted(top + list(zip((-scores[good]).tolist(), self.ids[candidates[good]].tolist(), strict=True)))[:k]
        return top


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
            part = batch.slice(at, SHARD_DOCUMENTS)
            if held and rows + part.num_rows > SHARD_DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            held.append(part)
            rows += part.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _searched(vectors: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, length: int,
              k: int) -> DataFrame:
    """Each partition's k best documents for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        found: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for table in _shards(batches):
            table = table.combine_chunks()
            ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
            lists = table.column("terms").combine_chunks()
            numbers = lists.flatten().to_numpy().astype(np.int64)
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            sizes = lists.value_lengths().to_numpy()
            filled = sizes > 0
            m = 10 + 90 * table.column("n_terms").to_numpy() * documents // length
            scores = weight[numbers] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(m, sizes)))
            if not filled.any():
                continue
            shard = Shard(ids[filled], np.concatenate([[0], np.cumsum(sizes[filled])]), numbers, scores, len(weight))
            found = [shard.search(item, top, k) for (_, item), top in zip(wanted, found, strict=True)]
        rows = [(number, doc_id, -score) for (number, _), top in zip(wanted, found, strict=True) for score, doc_id in top]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id and score.

    ``items`` holds item_id and text; texts that share an item_id form one item. Only
    scores above 0 count; equal scores rank by ascending doc_id, a missing
    one last. Items are read in groups of ITEMS_AT_ONCE. Null and empty
    texts have no terms: such documents are never found, such items find
    nothing. Rows repeated in full are documents of their own. Empty tables give
    an empty result; columns besides those named are ignored.
    """
    named = stored(items.groupBy("item_id").agg(F.collect_list("text").alias("texts"))
                   .withColumn("item", F.monotonically_increasing_id()), "search-items")
    groups = -(-named.count() // ITEMS_AT_ONCE) or 1
    results = None
    for group in range(groups):
        part = _search_group(docs, named.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group), k)
        results = part if results is None else results.unionByName(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(named.select("item", "item_id"), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def _search_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    # at most ITEMS_AT_ONCE items, twice as many where hashes fall unevenly
    held = {row["item"]: set().union(*map(terms, row["texts"])) for row in items.collect()}
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*held.values())))}
    vectors = stored(document_vectors(docs, vocabulary), "term-vectors")
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1)))
                        for n in range(len(vocabulary))], dtype=np.int64)
    numbered = [(item, np.array(sorted(map(vocabulary.__getitem__, words)), dtype=np.int64)) for item, words in held.items()]
    return stored(_searched(vectors, numbered, weights, documents, length, k), "best-documents")
