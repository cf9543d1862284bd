"""Hashes of word windows and helpers for tasks that read rows in sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int) -> Callable[[int], np.ndarray]:
    """Powers of ``base`` modulo 2^64, computed once and extended on demand."""
    known = np.ones(1, dtype=np.uint64)

    def first(n: int) -> np.ndarray:
        nonlocal known
        while len(known) < n:
            step = np.uint64(pow(base, len(known), 2**64))
            known = np.concatenate([known, known * step])
        return known[:n]

    return first


_UP, _DOWN = _powers(BASE), _powers(INVERSE)


def window_hashes(text: str | None, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, in order, with A-Z lower-cased.

    Text of fewer words is one window; text without words has none. All
    hashes come from one running polynomial sum over the text's bytes.
    """
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return np.empty(0, dtype=np.uint64)
    values = np.frombuffer(data, dtype=np.uint8)
    gaps = np.flatnonzero(values == 32)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _UP(len(data)), out=total[1:])
    if len(gaps) + 1 < width:
        starts, ends = np.array([0]), np.array([len(data)])
    else:
        starts = np.concatenate([[0], gaps + 1])[:len(gaps) + 2 - width]
        ends = np.concatenate([gaps, [len(data)]])[width - 1:]
    hashes = (total[ends] - total[starts]) * _DOWN(len(data))[starts]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that agree in the first ``keys`` columns, from sorted batches.

    Yields tables of one or more groups with the positions where the groups
    begin, closed by the table's length.
    """
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(held)
        ids = np.stack([whole.column(i).to_numpy() for i in range(keys)])
        return whole, np.concatenate([[0], np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1, [ids.shape[1]]])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        last = int((ids == ids[:, -1:]).all(axis=0).argmax())
        if held and last == 0 and all(held[-1].column(i)[-1] == batch.column(i)[0] for i in range(keys)):
            held.append(batch)
            continue
        if held or last:
            held.append(batch.slice(0, last))
            yield table()
        held = [batch.slice(last)]
    if held:
        yield table()
