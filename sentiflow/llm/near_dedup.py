"""Near-duplicate detection with a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Its signature holds 24
MinHash symbols of 16 bits. Two documents with a similarity of 0.85 differ in
3.6 symbols on average. The signature is split into 6 chunks of 4 symbols: if
two signatures differ in at most 11 symbols, the pigeonhole principle leaves a
chunk with at most one difference. Each document is therefore filed under
every chunk with each one of its symbols left out, and any two signatures
within distance 11 meet under some key. (A pair at exactly 0.85 has a distance
over 11 with a probability below 0.0001.)

The work runs in four steps:

1. Documents with equal shingle sets become one node.
2. Nodes that meet under a key and lie within the distance are clustered by
   signature.
3. Within a cluster, links are confirmed on the full shingle sets.
4. Components of confirmed links are the groups; the smallest doc_id stays.

Nodes have numbers of their own, and documents are told apart by doc_id and
text together: ids may be missing or repeated.

A task searches a bucket or cluster from node to node and sets aside what it
has reached, so it returns a tree of links, never all pairs. Buckets and
clusters too large for one task are cut into blocks, and every two blocks meet
in a task of their own; nothing is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components
from sentiflow.llm.text import map_rows, stored
from sentiflow.llm.windows import sorted_groups, window_hashes

SHINGLE_WORDS = 5
#: Smallest similarity of linked documents, in percent.
SIMILARITY = 85
CHUNKS, CHUNK_SYMBOLS = 6, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Chunks with one error each cover this distance.
DISTANCE = 2 * CHUNKS - 1
#: Rows of a signature bucket, and shingles of a cluster, that one block holds.
BUCKET_BLOCK = 4096
CLUSTER_BLOCK = 100_000

MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SYMBOL_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    return np.unique(window_hashes(text, SHINGLE_WORDS))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash symbols of a non-empty shingle set."""
    least = np.full(SYMBOLS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 16384):
        np.minimum(least, np.multiply.outer(MULTIPLIERS, hashes[at:at + 16384]).min(axis=1), out=least)
    least = (least ^ (least >> np.uint64(32))) * SYMBOL_MIX
    return (least >> np.uint64(48)).astype(np.uint16)


def _named(docs: DataFrame) -> DataFrame:
    """doc_id, the SHA-256 of the text, and the text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_sha().alias("text_sha"), "text")


def _text_sha() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha, n_shingles, a digest of the shingle set and its signature; null for empty sets."""
    def start():
        def row(doc_id, text_sha, text):
            hashes = shingles(text)
            if not len(hashes):
                return doc_id, text_sha, 0, None, None
            digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
            return doc_id, text_sha, len(hashes), digest, signature(hashes).tobytes()
        return row

    return map_rows(_named(docs), "doc_id long, text_sha binary, n_shingles long, digest binary, signature binary", start)


def _in_block_pairs(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Send each row to the tasks where its block meets the others.

    Adds ``first`` and ``second``. A key with one block is one task; with
    more, every two blocks share a task.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: o != F.col("block")))
    return (rows.withColumn("blocks", blocks.cast("long")).withColumn("block", block)
            .withColumn("other", F.explode(others))
            .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
            .drop("blocks", "block", "other")
            .repartition(key, "first", "second").sortWithinPartitions(key, "first", "second", "node"))


def _tree(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is connected among ``count`` items.

    ``near(i, rest)`` tells which of the items ``rest`` are linked to item i.
    An item is compared only with those that no search has reached.
    """
    links, rest, reached = [], np.arange(count), []
    while len(rest):
        item, rest = (reached.pop(), rest) if reached else (int(rest[0]), rest[1:])
        if len(rest):
            hit = near(item, rest)
            found = rest[hit].tolist()
            links += [(item, other) for other in found]
            reached += found
            rest = rest[~hit]
    return links


LINKS = "a long, b long"


def _link_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(links), axis=0) if links else np.empty((0, 2), dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_signatures(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes whose signatures lie within DISTANCE."""
    def file(batches):
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
            parts = signs.astype(np.int64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            for chunk in range(CHUNKS):
                for left_out in range(CHUNK_SYMBOLS):
                    kept = np.delete(parts[:, chunk], left_out, axis=1)
                    key = (chunk * CHUNK_SYMBOLS + left_out << 48) + (kept[:, 0] << 32) + (kept[:, 1] << 16) + kept[:, 2]
                    yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0), batch.column(1)],
                                                     names=["key", "node", "signature"])

    def search(batches):
        for table, bounds in sorted_groups(batches, keys=3):
            ids = table.column("node").to_numpy()
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
            sizes = np.diff(bounds)
            two = bounds[:-1][sizes == 2]
            two = two[(signs[two] != signs[two + 1]).sum(axis=1) <= DISTANCE]
            links = [np.stack([ids[two], ids[two + 1]], axis=1)]
            for at, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                own = signs[at:at + size]
                found = _tree(size, lambda i, rest, own=own: (own[rest] != own[i]).sum(axis=1) <= DISTANCE)
                if found:
                    links.append(ids[at + np.array(found)])
            yield _link_batch(links)

    filed = nodes.select("node", "signature").mapInArrow(file, "key long, node long, signature binary")
    crowded = stored(filed.groupBy("key").count().where(F.col("count") > BUCKET_BLOCK), "crowded-buckets")
    blocks = F.coalesce(F.ceil(F.col("count") / BUCKET_BLOCK), F.lit(1))
    dealt = _in_block_pairs(filed.join(crowded, "key", "left"), "key", blocks)
    return dealt.select("key", "first", "second", "node", "signature").mapInArrow(search, LINKS)


def confirmed_links(docs: DataFrame, clusters: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all documents of a cluster with similar shingle sets.

    ``clusters`` holds node, component, n_shingles and ``first``, the doc_id
    and text_sha of the document whose text stands for the node.
    """
    def search(batches):
        for table, bounds in sorted_groups(batches, keys=3):
            ids, texts, links = table.column("node").to_numpy(), table.column("text"), []
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [shingles(texts[i].as_py()) for i in range(begin, end)]
                if found := _similar(sets, similarity):
                    links.append(ids[begin + np.array(found)])
            yield _link_batch(links)

    totals = stored(clusters.groupBy("component").agg(F.sum("n_shingles").alias("total")), "cluster-sizes")
    members = clusters.join(totals, "component").select(
        "node", "component", "total", F.col("first.doc_id").alias("first_id"), F.col("first.text_sha").alias("first_sha"))
    texts = (_named(docs).join(members, (F.col("text_sha") == F.col("first_sha")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("node", "component", "total", "text").dropDuplicates(["node"]))
    dealt = _in_block_pairs(texts, "component", F.ceil(F.col("total") / CLUSTER_BLOCK))
    return dealt.select("component", "first", "second", "node", "text").mapInArrow(search, LINKS)


def _similar(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Tree of links between sets with 100 * intersection >= similarity * union."""
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    present = np.zeros(numbers.max() + 1, dtype=np.int32)
    owned: dict = {"rest": None}

    def near(item: int, rest: np.ndarray) -> np.ndarray:
        if owned["rest"] is None or len(owned["rest"]) != len(rest):
            owned["rest"] = rest
            owned["numbers"] = np.concatenate([numbers[ends[i] - sizes[i]:ends[i]] for i in rest])
            owned["starts"] = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        own = numbers[ends[item] - sizes[item]:ends[item]]
        present[own] = 1
        common = np.add.reduceat(present[owned["numbers"]], owned["starts"]).astype(np.int64)
        present[own] = 0
        return 100 * common >= similarity * (sizes[item] + sizes[rest] - common)

    return _tree(len(sets), near)


def _grouped(docs: DataFrame, similarity: int) -> DataFrame:
    """doc_id, text_sha and n_shingles of every row, with ``keeper``, the document that stays for its group."""
    rows = stored(sketch(docs), "signatures")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha")
    nodes = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min(document).alias("first"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature")).withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    near = stored(near_signatures(nodes), "near-signatures")
    clusters = stored(connected_components(near).join(nodes.select("node", "n_shingles", "first"), "node"), "clusters")
    groups = connected_components(stored(confirmed_links(docs, clusters, similarity), "confirmed-links"))
    linked = stored(groups.join(nodes.select("node", "digest", "first"), "node"), "groups")
    keepers = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    named = stored(nodes.select("digest", "first").join(
        linked.join(keepers, "component").select("digest", "keeper"), "digest", "left")
        .select("digest", F.coalesce("keeper", "first").alias("keeper")), "keepers")
    return rows.join(named, "digest", "left").select(
        "doc_id", "text_sha", "n_shingles", F.coalesce("keeper", document).alias("keeper"))


def _stays() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("text_sha") == F.col("keeper.text_sha"))


def link_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that can be reached over links,
    including the document's own; it is null if none of these documents has
    an id. Null, empty and blank texts have no shingles and link with nothing.
    Of several texts under the smallest doc_id one is kept. Rows repeated in
    full give repeated results; columns besides doc_id and text are ignored.
    """
    return _grouped(docs, similarity).select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"), _stays().alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Documents are told apart by doc_id and text together, so missing or
    repeated ids lose no group.
    """
    staying = _grouped(docs, similarity).where(_stays()).select(
        F.col("doc_id").alias("staying_id"), F.col("text_sha").alias("staying_sha")).distinct()
    text = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                       _text_sha().alias("text_sha"))
    return (text.join(staying, (F.col("text_sha") == F.col("staying_sha"))
                      & F.col("doc_id").eqNullSafe(F.col("staying_id")), "left_semi")
            .dropDuplicates(["doc_id", "text_sha"]).select("document.*"))
