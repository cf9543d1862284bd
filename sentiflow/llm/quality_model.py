"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by twelve simple measures. Each measure is cut into bins,
and boosting visits the measures in turn, fitting a shallow tree over the bins
to what the model still gets wrong and adding it to that measure's lookup
table. The pairs of measures that explain most of the rest get tables of their
own. A score is a sum of looked-up values, one per measure and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.labelled import labelled_sample
from sentiflow.llm.text import map_rows

MEASURES = ("log words", "word length", "distinct words", "capitals", "digits", "symbols", "rules and brackets",
            "exclamations", "stops", "beyond ascii", "words per line", "distinct lines")
#: Training documents per class at most.
SAMPLE_PER_CLASS = 10_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 150, 40, 0.1, 2.0

BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&@", b"|<>~^=_/\\[]{}", b"!?", b".,;:", bytes(range(128, 256)))
_GROUP = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(BYTE_GROUPS, 1):
    _GROUP[list(_members)] = _number


def measures(text: str | None) -> list[float]:
    """The values of MEASURES for a whole text; zeros for null or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    letters = sum(map(len, words))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    groups = np.bincount(_GROUP, weights=counts, minlength=len(BYTE_GROUPS) + 1)[1:] / letters
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [float(np.log1p(len(words))), letters / len(words), len(set(words)) / len(words), *groups.tolist(),
            float(np.log1p(len(words) / len(lines))), len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """Lookup tables per measure and per pair of measures."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        total = np.full(len(values), self.base)
        for column, edges, table in zip(values.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = [np.searchsorted(e, c, side="right") for c, e in zip(values.T, self.pair_edges, strict=True)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between distinct values, near the quantiles."""
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher")) if len(column) else np.empty(0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over ordered bins, as the value it gives to each bin."""
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (h[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SMOOTHING)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + SMOOTHING))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid: the best cut of the rows, then a cut of the columns on either side."""
    def halves(cut: int) -> list[np.ndarray]:
        return [_tree(gradient[part].sum(axis=0), weight[part].sum(axis=0), 1) for part in (slice(cut), slice(cut, None))]

    def gain(cut: int) -> float:
        upper, lower = halves(cut)
        return float(upper @ gradient[:cut].sum(axis=0) + lower @ gradient[cut:].sum(axis=0))

    if len(gradient) < 2:
        return np.tile(_tree(gradient.sum(axis=0), weight.sum(axis=0), 1), (len(gradient), 1))
    best = max(range(1, len(gradient)), key=gain)
    upper, lower = halves(best)
    return np.concatenate([np.tile(upper, (best, 1)), np.tile(lower, (len(gradient) - best, 1))])


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting; without both labels the model gives one constant score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges, pair_edges = ([_edges(c, bins) for c in values.T] for bins in (BINS, PAIR_BINS))
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, tables, pair_edges, {})
    if len(np.unique(labels)) < 2:
        return model
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, values.T, strict=True)]
    total = np.full(len(labels), model.base)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(bins, labels - chance, size), np.bincount(bins, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for bins, table in zip(binned, tables, strict=True):
            step = RATE * _tree(*sums(bins, len(table)), depth=2)
            table += step
            total += step[bins]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, values.T, strict=True)]
    sizes = [len(e) + 1 for e in pair_edges]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(s.reshape(sizes[i], sizes[j]) for s in sums(coarse[i] * sizes[j] + coarse[j], sizes[i] * sizes[j]))

    def unexplained(pair: tuple[int, int]) -> float:
        gradient, weight = grid(*pair)
        return float((gradient**2 / (weight + SMOOTHING)).sum())

    for pair in sorted(combinations(range(len(edges)), 2), key=unexplained, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros([sizes[i] for i in pair])
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * _pair_tree(*grid(i, j))
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> AdditiveModel:
    """Fit ``labels.quality`` on a bounded sample of the documents whose labels are ``usable``."""
    sample = labelled_sample(docs, labels, "quality", usable, SAMPLE_PER_CLASS)

    def start():
        return lambda text, label: (measures(text), label)

    rows = map_rows(sample, "measures array<double>, label int", start).toPandas()
    return fit(np.array(rows.measures.tolist()).reshape(-1, len(MEASURES)), rows.label.to_numpy(dtype=float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and the score of every whole text; null and blank texts are scored as empty.

    Repeated rows give repeated results; columns besides doc_id and text are
    ignored.
    """
    def run(batches):
        for batch in batches:
            values = np.array([measures(t.as_py()) for t in batch.column(1)]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))))

    return docs.where(quality("text") >= threshold)
