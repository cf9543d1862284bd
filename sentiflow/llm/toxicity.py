"""Toxicity classifier: a bidirectional gated recurrent network with attention.

Each word enters the network as evidence from two tables learned on the
training documents: how much more often than expected the word itself, and
its five-letter character groups, occur in toxic documents. Character groups
carry over to spellings and endings never seen. The network reads windows of
WINDOW words in both directions, attention pools the states, and a text scores
as its worst window. Windows overlap and cover the whole text.

Labels exist for documents, not for windows: training uses every
document's worst window, which is looked for anew as the network learns. Training runs in numpy on a bounded sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.labelled import labelled_sample

WINDOW, STRIDE = 24, 16
STATES = 8
INPUTS = 4
TABLE_BITS = 18
#: Training documents per class at most.
SAMPLE_PER_CLASS = 2_000
PASSES, BATCH, RATE = 20, 64, 0.02
#: Passes that begin by looking for every document's worst window anew.
SEARCHES = (0, 1, 3, 6, 10)
#: Words scored at a time; bounds a task's memory.
WORDS_AT_ONCE = 400_000
EDGES = b".,;:!?\"'()[]{}#*$%&|<>-"

Weights = dict[str, np.ndarray]


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Table rows of whole words."""
    return np.array([zlib.crc32(w) & (1 << TABLE_BITS) - 1 for w in words], dtype=np.int64)


def group_numbers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all five-letter groups of ``<word>``, and where each word's groups begin."""
    marked = [(b"<" + w + b">").ljust(5, b">") for w in words]
    data = np.frombuffer(b"".join(marked) + b">>>>", dtype=np.uint8).astype(np.uint64)
    code = sum(data[i:len(data) - 4 + i] << np.uint64(8 * i) for i in range(5))
    lengths = np.array([len(m) for m in marked])
    ends = np.cumsum(lengths)
    inside = np.ones(ends[-1], dtype=bool)
    for back in range(1, 5):
        inside[ends - back] = False
    numbers = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return numbers[inside], np.cumsum(lengths - 4) - (lengths - 4)


def indexed(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of some texts, A-Z lower-cased and without marks at the ends, and each text as indexes."""
    index: dict[bytes, int] = {}
    rows = [np.array([index.setdefault(w, len(index)) for w in (t or "").encode("utf-8", "surrogatepass").lower().split()],
                     dtype=np.int64) for t in texts]
    return [w.strip(EDGES) for w in index], rows


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far toxic documents with a table row exceed their expected number, in deviations, cut at 4 and scaled to 1."""
    expected = (toxic + clean) * share
    return (np.clip((toxic - expected) / np.sqrt(expected + 1), -4, 4) / 4).astype(np.float32)


def inputs(words: list[bytes], word_table: np.ndarray, group_table: np.ndarray) -> np.ndarray:
    """Per word its own evidence and the largest, mean and smallest of its character groups."""
    if not words:
        return np.zeros((0, INPUTS), dtype=np.float32)
    groups, begin = group_numbers(words)
    values = group_table[groups]
    counts = np.diff(np.append(begin, len(values)))
    return np.stack([word_table[word_numbers(words)], np.maximum.reduceat(values, begin),
                     np.add.reduceat(values, begin) / counts, np.minimum.reduceat(values, begin)], axis=1).astype(np.float32)


def windows(length: int) -> np.ndarray:
    """Where the overlapping windows of a text begin; at least one, and the last reaches the end."""
    return np.arange(0, max(length - WINDOW, 0) + STRIDE, STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(seed: int = 5) -> Weights:
    draw = np.random.default_rng(seed)
    weights = {}
    for side in ("forward", "backward"):
        weights[f"{side}_in"] = draw.normal(0, 0.5, (INPUTS, 3 * STATES))
        weights[f"{side}_state"] = draw.normal(0, 0.3, (STATES, 3 * STATES))
        weights[f"{side}_bias"] = np.zeros(3 * STATES)
    return weights | {"attention": draw.normal(0, 0.3, 2 * STATES), "out": draw.normal(0, 0.3, 2 * STATES), "bias": np.zeros(1)}


def _read(weights: Weights, side: str, x: np.ndarray, memory: list | None) -> np.ndarray:
    """States of one direction for windows x (window, place, input)."""
    n, length = x.shape[:2]
    projected = x @ weights[f"{side}_in"] + weights[f"{side}_bias"]
    state, recurrent = np.zeros((n, STATES), dtype=x.dtype), weights[f"{side}_state"]
    states = np.empty((n, length, STATES), dtype=x.dtype)
    for t in range(length) if side == "forward" else reversed(range(length)):
        own, past = projected[:, t], state @ recurrent
        gates = _sigmoid(own[:, :2 * STATES] + past[:, :2 * STATES])
        keep, reset = gates[:, :STATES], gates[:, STATES:]
        fresh = np.tanh(own[:, 2 * STATES:] + reset * past[:, 2 * STATES:])
        if memory is not None:
            memory.append((t, state, past[:, 2 * STATES:], keep, reset, fresh))
        state = fresh + keep * (state - fresh)
        states[:, t] = state
    return states


def _pool(weights: Weights, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    focus = states @ weights["attention"]
    focus = np.exp(focus - focus.max(axis=1, keepdims=True))
    focus /= focus.sum(axis=1, keepdims=True)
    pooled = (focus[:, :, None] * states).sum(axis=1)
    return focus, pooled, pooled @ weights["out"] + weights["bias"]


def network(weights: Weights, x: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity for each window."""
    return _pool(weights, np.concatenate([_read(weights, side, x, None) for side in ("forward", "backward")], axis=2))[2]


def gradients(weights: Weights, x: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over windows and its gradient for every weight."""
    memories: dict[str, list] = {"forward": [], "backward": []}
    states = np.concatenate([_read(weights, side, x, memory) for side, memory in memories.items()], axis=2)
    focus, pooled, odds = _pool(weights, states)
    loss = float(np.mean(np.logaddexp(0, odds) - labels * odds))
    error = (_sigmoid(odds) - labels) / len(labels)
    found = {"out": error @ pooled, "bias": np.array([error.sum()])}
    to_pooled = error[:, None] * weights["out"]
    to_focus = (states * to_pooled[:, None]).sum(axis=2)
    to_focus = focus * (to_focus - (focus * to_focus).sum(axis=1, keepdims=True))
    found["attention"] = np.einsum("nt,nts->s", to_focus, states)
    to_states = focus[:, :, None] * to_pooled[:, None] + to_focus[:, :, None] * weights["attention"]
    for side, own in (("forward", to_states[:, :, :STATES]), ("backward", to_states[:, :, STATES:])):
        recurrent, later = weights[f"{side}_state"], np.zeros((len(x), STATES))
        to_projected, to_recurrent = np.zeros((*x.shape[:2], 3 * STATES)), np.zeros_like(recurrent)
        for t, state, past, keep, reset, fresh in reversed(memories[side]):
            arriving = own[:, t] + later
            to_fresh = arriving * (1 - keep) * (1 - fresh**2)
            to_gates = np.concatenate([arriving * (state - fresh) * keep * (1 - keep),
                                       to_fresh * past * reset * (1 - reset)], axis=1)
            to_projected[:, t] = np.concatenate([to_gates, to_fresh], axis=1)
            to_past = np.concatenate([to_gates, to_fresh * reset], axis=1)
            to_recurrent += state.T @ to_past
            later = arriving * keep + to_past @ recurrent.T
        found |= {f"{side}_state": to_recurrent, f"{side}_bias": to_projected.sum(axis=(0, 1)),
                  f"{side}_in": np.einsum("nti,ntg->ig", x, to_projected)}
    return loss, found


class ToxicityModel:
    """Evidence tables and network weights."""

    def __init__(self, word_table: np.ndarray, group_table: np.ndarray, weights: Weights) -> None:
        self.word_table, self.group_table = word_table, group_table
        self.weights = {name: w.astype(np.float32) for name, w in weights.items()}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        words, rows = indexed(texts)
        return _worst(self.weights, inputs(words, self.word_table, self.group_table), rows)[0]


def _cut(values: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as inputs, and where each text's windows begin."""
    values = np.vstack([values, np.zeros((1, INPUTS), dtype=np.float32)])
    starts = [windows(len(row)) for row in rows]
    places = []
    for row, start in zip(rows, starts, strict=True):
        padded = np.full(start[-1] + WINDOW, len(values) - 1)
        padded[:len(row)] = row[:len(padded)]
        places.append(padded[start[:, None] + np.arange(WINDOW)])
    counts = np.array([len(s) for s in starts])
    return values[np.concatenate(places)], np.cumsum(counts) - counts


def _worst(weights: Weights, values: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest window probability and that window's inputs."""
    x, begin = _cut(values, rows)
    odds = np.concatenate([network(weights, x[i:i + 4096]) for i in range(0, len(x), 4096)])
    ends = np.append(begin[1:], len(x))
    top = np.array([a + int(odds[a:b].argmax()) for a, b in zip(begin, ends, strict=True)])
    return _sigmoid(odds[top].astype(np.float64)), x[top]


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Train on texts with labels 0 and 1; without both, the score is one constant.

    In training, a text's own count is left out of its words' evidence, so the
    network learns from evidence as strong as it will meet in new texts.
    """
    words, rows = indexed(texts)
    share = float((labels.sum() + 1) / (len(labels) + 2))
    empty = np.zeros(1 << TABLE_BITS)
    weights = new_weights()
    if len(np.unique(labels)) < 2 or not words:
        weights |= {"out": np.zeros(2 * STATES), "bias": np.array([np.log(share / (1 - share))])}
        return ToxicityModel(empty.astype(np.float32), empty.astype(np.float32), weights)
    numbers, (groups, begin) = word_numbers(words), group_numbers(words)
    ends = np.append(begin[1:], len(groups))
    counts = np.zeros((2, 2, 1 << TABLE_BITS))  # words or groups, label, table row
    for row, label in zip(rows, labels.astype(int), strict=True):
        own = np.unique(row)
        counts[0, label, np.unique(numbers[own])] += 1
        if len(own):
            counts[1, label, np.unique(np.concatenate([groups[begin[w]:ends[w]] for w in own]))] += 1
    tables = [evidence(c[1], c[0], share) for c in counts]
    without = {label: inputs(words, *(evidence(np.maximum(c[1] - label, 0), np.maximum(c[0] - 1 + label, 0), share)
                                      for c in counts)) for label in (0, 1)}
    classes = {label: [rows[i] for i in np.flatnonzero(labels == label)] for label in (0, 1)}
    cut = {label: _cut(without[label], own) for label, own in classes.items()}
    draw, step = np.random.default_rng(3), 0
    moment = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    for number in range(PASSES):
        if number in SEARCHES:
            light, chosen = {name: w.astype(np.float32) for name, w in weights.items()}, []
            for label, (own, first) in cut.items():
                # before the network knows anything, a window's evidence points to the worst one
                worst = own.max(axis=(1, 2)) if number == 0 else np.concatenate(
                    [network(light, own[i:i + 4096]) for i in range(0, len(own), 4096)])
                last = np.append(first[1:], len(own))
                top = [a + int(worst[a:b].argmax()) for a, b in zip(first, last, strict=True)]
                chosen.append((own[top], np.full(len(top), float(label))))
            x, y = (np.concatenate(part) for part in zip(*chosen, strict=True))
        order = draw.permutation(len(x))
        for at in range(0, len(x), BATCH):
            part, step = order[at:at + BATCH], step + 1
            for name, slope in gradients(weights, x[part], y[part])[1].items():
                mean, square = moment[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights[name] = weights[name] - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(*tables, weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fit ``labels.toxic`` on a bounded sample of the documents whose labels are ``usable``."""
    rows = labelled_sample(docs, labels, "toxic", usable, SAMPLE_PER_CLASS).toPandas()
    rows = rows.sort_values(["label", "text"], na_position="first")
    return fit(rows.text.where(rows.text.notna(), None).tolist(), rows.label.to_numpy(dtype=float))


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about WORDS_AT_ONCE words; a longer text stands alone."""
    share = np.cumsum([len(t or "") for t in texts]) // (6 * WORDS_AT_ONCE)
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
    return zip(cuts[:-1], cuts[1:], strict=True)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the toxicity of every whole text; null and blank texts are scored as empty.

    Repeated rows give repeated results; columns besides doc_id and text are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two tables of fixed size

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in _portions(texts) if texts else ():
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(shared.value.score(texts[begin:end]))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
