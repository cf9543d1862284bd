"""Find passages that documents repeat from other documents, small edits included.

Seeds are hashes of six words in a row; of every four consecutive ones the
smallest is kept, so any shared run of nine words shares a seed. All documents
are joined on their seeds: each seed, wherever it stands in a document, points to
one place in the document with the smallest doc_id that holds it. Between a document and one such source, seeds that come
in the same order in both are chained: a chain scores its seeds' words and
pays for the gaps between them. A Fenwick tree over source positions gives
each seed its best predecessor in logarithmic time.

The words under each long chain are then aligned with those of its source, in
a narrow band around the chain's diagonal and a little beyond its outer seeds.
That gives the passage's true ends and the words that both texts share in
order; long and similar passages are reported.

A passage that thousands of documents share costs each of them its own seeds
only, as all point to one source.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import SPACE_CLASS, SPACES, stored
from sentiflow.llm.windows import sorted_groups, window_hashes

SEED_WORDS = 6
SEED_WINDOW = 4
#: Equal seeds at most this many words apart belong to one run.
NEAR_PLACES = 12
#: Cost of each word skipped in the document or in the source.
GAP_COST = 0.1
#: Words from a repeated stretch's first to last seed. A shared passage of 51 words
#: reaches this even if edits hide up to 11 words at either end.
MIN_WORDS = 29
#: Words that the alignment may run ahead or behind in the source, that it looks beyond a
#: chain's outer seeds, and that may lie between two seeds of an aligned part.
BAND = 16
#: Words of an aligned passage, and the share of them that both texts have in order.
PASSAGE_WORDS = 40
MIN_SIMILARITY = 0.7

PASSAGES = ("doc_id long, start_word long, end_word long, source_doc_id long, source_start long, "
            "source_end long, seeds long")


def seeds(docs: DataFrame) -> DataFrame:
    """The seeds (seed, doc_id, at, run) of all documents.

    A seed counts at each of its places in a document. Text that repeats one
    word or phrase gives the same seed over and over; such near places count
    as one, and ``run`` is the number of words from the first to the last of
    them. Runs that make a passage by themselves have a seed of their own, and
    so point to a source whose run is as long.
    """
    def pick(batches):
        for batch in batches:
            found, places, runs, counts = [], [], [], []
            for text in batch.column(1):
                hashes = window_hashes(text.as_py(), SEED_WORDS)
                if len(hashes) > SEED_WINDOW:
                    view = np.lib.stride_tricks.sliding_window_view(hashes, SEED_WINDOW)
                    at = np.unique(view.argmin(axis=1) + np.arange(len(view)))
                else:
                    at = np.arange(len(hashes))[hashes == hashes.min()] if len(hashes) else np.arange(0)
                own, first, run = _runs(hashes[at], at) if len(at) else (hashes, at, at)
                long = run >= MIN_WORDS - SEED_WORDS
                found.append(np.where(long, ~own, own).view(np.int64))
                places.append(first.astype(np.int32))
                runs.append(run.astype(np.int32))
                counts.append(len(own))
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids, type=pa.int64()),
                                                  pa.array(np.concatenate(places)), pa.array(np.concatenate(runs))],
                                                 names=["seed", "doc_id", "at", "run"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pick, "seed long, doc_id long, at int, run int"))


def _runs(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of near places of each hash: the hash, the first place and the run's length."""
    order = np.argsort(hashes, kind="stable")
    hashes, at = hashes[order], at[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (np.diff(at) > NEAR_PLACES)
    begin = np.flatnonzero(new)
    return hashes[begin], at[begin], at[np.append(begin[1:], len(at)) - 1] - at[begin]


def chains(at: np.ndarray, source_at: np.ndarray) -> list[list[int]]:
    """Chain seeds that are in order in both texts; best chains first, no seed twice.

    ``at`` is sorted. A chain's score is the sum of SEED_WORDS for each seed,
    less for overlapping ones, minus GAP_COST for each word between them.
    """
    ranks = (np.unique(source_at, return_inverse=True)[1] + 1).tolist()
    size, where, sources = max(ranks), at.tolist(), source_at.tolist()
    tree = [(-np.inf, -1)] * (size + 1)
    scores, before = [], []
    for i, (place, source, rank) in enumerate(zip(where, sources, ranks, strict=True)):
        best, previous, left = -np.inf, -1, rank - 1
        while left > 0:
            if tree[left][0] > best:
                best, previous = tree[left]
            left &= left - 1
        gain = best - GAP_COST * (place + source)
        score = SEED_WORDS
        if gain > 0:
            score += gain - max(0, SEED_WORDS - (place - where[previous]))
        else:
            previous = -1
        scores.append(score)
        before.append(previous)
        entry, right = (score + GAP_COST * (place + source + 2 * SEED_WORDS), i), rank
        while right <= size:
            if entry > tree[right]:
                tree[right] = entry
            right += right & -right
    used, found = [False] * len(where), []
    for i in sorted(range(len(where)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _parts(at: np.ndarray, source_at: np.ndarray, run: np.ndarray) -> list[tuple[int, int, int]]:
    """First seed, last seed and number of seeds of each part of a chain that one band can hold."""
    ahead, parts, begin = source_at - at, [], 0
    for i in range(1, len(at) + 1):
        if (i == len(at) or abs(ahead[i] - ahead[begin]) > BAND
                or at[i] - at[i - 1] - run[i - 1] - SEED_WORDS > BAND):
            parts.append((begin, i - 1, i - begin))
            begin = i
    return parts


def _candidates(batches):
    """Parts of chains per document from anchors (doc_id, source, at, source_at, run) sorted by document, source and place."""
    for table, bounds in sorted_groups(batches, keys=1):
        doc, source, at, source_at, run = (table.column(i).to_numpy() for i in range(5))
        rows = []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            cuts = np.flatnonzero(np.diff(source[begin:end])) + begin + 1
            own = set()
            for a, b in zip([begin, *cuts], [*cuts, end], strict=True):
                for chain in chains(at[a:b], source_at[a:b]):
                    seeds_at = a + np.array(chain)
                    for i, j, count in _parts(at[seeds_at], source_at[seeds_at], run[seeds_at]):
                        first, last = seeds_at[i], seeds_at[j]
                        own.add((int(doc[a]), int(at[first]), int(at[last] + run[last]) + SEED_WORDS, int(source[a]),
                                 int(source_at[first]), int(source_at[last] + run[last]) + SEED_WORDS, count))
            rows += _without_chance_seeds(_long_stretches(own, MIN_WORDS))
        yield _batch(rows)


def _without_chance_seeds(own: list[tuple]) -> list[tuple]:
    """Leave out single seeds of other sources inside a long part, which are common phrases of a passage found already."""
    kept, end = [], -1
    for part in sorted(own, key=lambda p: (p[1], -p[2])):
        if part[6] > 1 or part[2] > end:
            kept.append(part)
        if part[2] - part[1] >= MIN_WORDS:
            end = max(end, part[2])
    return kept


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    names = [part.split()[0] for part in PASSAGES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=names)


def _long_stretches(own: Iterable[tuple], least: int) -> list[tuple]:
    """Passages in stretches of ``least`` words or more; a stretch may take its parts from several sources."""
    kept, stretch, end = [], [], None
    for part in [*sorted(own, key=lambda p: p[1:]), None]:
        if part is None or (stretch and part[1] > end + SEED_WORDS):
            if stretch and end - stretch[0][1] >= least:
                kept += stretch
            stretch, end = [], None
        if part is not None:
            stretch.append(part)
            end = max(end or 0, part[2])
    return kept


def _laid_out(codes: np.ndarray, first: np.ndarray, count: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` words from each ``first`` on, forwards or backwards, with blanks (-1) around; and where each begins."""
    begin = np.cumsum(count + 2 * BAND) - count
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    flat = np.full(begin[-1] + count[-1] + 2 * BAND + 1, -1, dtype=np.int32)
    flat[np.repeat(begin, count) + within] = codes[np.repeat(first, count) + step * within]
    return flat, begin


def align(own: tuple, source: tuple, step: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align pairs of word sequences from their first words on, all pairs at once.

    Each side is (word numbers, first places, counts); ``step`` -1 reads backwards.
    An alignment gains 1 for each word shared in order and loses 1/2 for each
    other word of either side; it ends where that sum is highest. Returns the
    words it covers in both, and the shared ones.
    """
    rows = np.minimum(own[2], source[2] + BAND)
    order = np.argsort(-rows, kind="stable")
    a, a_begin = _laid_out(own[0], own[1][order], own[2][order], step)
    b, b_begin = _laid_out(source[0], source[1][order], source[2][order], step)
    near = np.lib.stride_tricks.sliding_window_view(b, 2 * BAND + 1)
    # Shared words up to each place of the band, times 256; the lowest six bits of a score tell the place.
    shared = np.zeros((len(rows), 2 * BAND + 1), dtype=np.int32)
    shared[:, :BAND] = -2**30
    places = np.arange(2 * BAND + 1, dtype=np.int32)
    cost = places - 64 * (places - BAND)
    best, top, length = (np.zeros(len(rows), dtype=np.int64) for _ in range(3))
    top += BAND
    active = np.searchsorted(-rows[order], -np.arange(rows.max(initial=0)), side="left")
    for i, n in enumerate(active.tolist()):
        now = shared[:n]
        step_up = now + (near[b_begin[:n] + i - BAND] == a[a_begin[:n] + i, None]) * np.int32(256)
        np.maximum(step_up[:, :-1], now[:, 1:], out=step_up[:, :-1])
        np.maximum.accumulate(step_up, axis=1, out=now)
        score = (now + cost).max(axis=1)
        gain = (score >> 6) - 2 * (i + 1)
        better = np.flatnonzero(gain > best[:n])
        best[better], top[better], length[better] = gain[better], score[better], i + 1
    ahead = (top & 63) - BAND
    found = np.empty((3, len(rows)), dtype=np.int64)
    found[:, order] = length, length + ahead, ((top >> 6) + ahead) // 4
    return found[0], found[1], found[2]


def _aligned(batches):
    """Candidates with their true ends, from rows of PASSAGES and the words around both places."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(7)])
        lists = [pc.split_pattern(pc.ascii_lower(batch.column(i)), " ") for i in (7, 8)]
        bounds = [column.offsets.to_numpy().astype(np.int64) for column in lists]
        codes = pa.concat_arrays([column.flatten() for column in lists]).dictionary_encode().indices.to_numpy()
        bounds[1] = bounds[1] + bounds[0][-1]
        after, before = [], []
        for start, bound in zip((table[1], table[4]), bounds, strict=True):
            middle = np.minimum(bound[:-1] + np.minimum(start, BAND), bound[1:])
            after.append((codes, middle, bound[1:] - middle))
            before.append((codes, middle - 1, middle - bound[:-1]))
        (own, source, same), (own_before, source_before, same_before) = align(*after), align(*before, step=-1)
        table[2], table[5] = table[1] + own, table[4] + source
        table[1], table[4] = table[1] - own_before, table[4] - source_before
        words_both = table[2] - table[1] + table[5] - table[4]
        alike = (same >= SEED_WORDS) & (2 * (same + same_before) >= MIN_SIMILARITY * words_both)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in table[:, alike]], names=batch.schema.names[:7])


def _joined(own: list[tuple]) -> list[tuple]:
    """Passages of one document, those that continue each other in the same source made one."""
    joined: list[tuple] = []
    for part in sorted(own, key=lambda p: (p[3], p[1], p[4], -p[2])):
        last = joined[-1] if joined else None
        if (last and last[3] == part[3] and part[1] <= last[2] + SEED_WORDS
                and last[4] <= part[4] <= last[5] + SEED_WORDS and abs(part[4] - part[1] - last[5] + last[2]) <= BAND):
            inside = part[2] <= last[2] and part[5] <= last[5]
            joined[-1] = (*last[:2], max(last[2], part[2]), *last[3:5], max(last[5], part[5]),
                          last[6] + (0 if inside else part[6]))
        else:
            joined.append(part)
    return joined


def _passages(batches):
    """Long passages per document from aligned ones sorted by document."""
    for table, bounds in sorted_groups(batches, keys=1):
        rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
        yield _batch([row for begin, end in zip(bounds[:-1], bounds[1:], strict=True)
                      for row in _long_stretches(_joined(rows[begin:end]), PASSAGE_WORDS)])


def _around(start: str, end: str) -> Column:
    """The words of ``text`` from BAND before one place to BAND after the other, one space between."""
    first, last = F.greatest(F.col(start) - BAND, F.lit(0)), F.col(end) + BAND
    # The text after the last word needed stays in one piece, which the slice leaves out.
    parts = F.split(F.btrim("text", F.lit(SPACES)), SPACE_CLASS + "+", (last + 1).cast("int"))
    return F.array_join(F.slice(parts, (first + 1).cast("int"), (last - first).cast("int")), " ")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per repeated passage: where it lies, in words, and the source it repeats.

    The source is the document with the smallest doc_id that holds the
    passage's seeds, and has no row for it. Null, empty and short texts have
    no passages; rows without doc_id are left out, as no one could name them;
    rows with the same doc_id count as one document. Columns besides doc_id
    and text are ignored.
    """
    rows = stored(seeds(docs), "seeds")
    place = F.struct("doc_id", (-F.col("run")).alias("shorter"), "at")
    shared = stored(rows.groupBy("seed").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
                    .where("first.doc_id < last")
                    .select("seed", F.col("first.doc_id").alias("source"), F.col("first.at").alias("source_at"),
                            (-F.col("first.shorter")).alias("source_run")), "shared-seeds")
    anchors = (rows.join(shared, "seed").where("doc_id > source")
               .select("doc_id", "source", "at", "source_at", F.least("run", "source_run").alias("run"))
               .repartition("doc_id").sortWithinPartitions("doc_id", "source", "at"))
    found = stored(anchors.mapInArrow(_candidates, PASSAGES), "passage-candidates")

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("text_id"), "text")
    places = [part.split()[0] for part in PASSAGES.split(", ")]
    with_source = (found.hint("shuffle_hash").join(texts, F.col("source_doc_id") == F.col("text_id"))
                   .select(*places, _around("source_start", "source_end").alias("source_words")))
    with_both = (with_source.hint("shuffle_hash").join(texts, F.col("doc_id") == F.col("text_id"))
                 .select(*places, _around("start_word", "end_word").alias("own_words"), "source_words"))
    return (with_both.mapInArrow(_aligned, PASSAGES).repartition("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(_passages, PASSAGES))
