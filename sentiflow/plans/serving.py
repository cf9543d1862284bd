"""The application entry point: optionally train, then score the live stream.

``train_then_serve`` takes the six settings of a deployment -- mode, vector
size, classifier kind, embedding path, classifier path and output folder --
checks them all before reading anything, trains and saves the models in
``train`` mode, and then starts the streaming scorer with the saved models.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.cleaner import TextRules
from sentiflow.ml import models as M
from sentiflow.plans import training
from sentiflow.streaming import jobs

MODES = ("score", "train")
SIZES = (15, 100)

USAGE = (
    "usage: train_then_serve MODE SIZE CLASSIFIER EMBEDDING_PATH CLASSIFIER_PATH OUTPUT_DIR\n"
    "  MODE        'train' (train, save, then serve) or 'score' (serve saved models)\n"
    "  SIZE        word-vector size: 15 or 100\n"
    "  CLASSIFIER  logistic_regression | boosted_trees | random_forest | linear_svc\n"
    "  EMBEDDING_PATH, CLASSIFIER_PATH  model directories (must not exist in train mode)\n"
    "  OUTPUT_DIR  folder receiving one CSV output per non-empty micro-batch"
)


def validate_arguments(mode, size, kind, embedding_path, classifier_path, out_dir) -> tuple:
    """Check the six settings; raise ``ValueError`` with the usage text."""
    problems = []
    if mode not in MODES:
        problems.append(f"MODE must be one of {MODES}, not {mode!r}")
    try:
        size_value = int(size)
    except (TypeError, ValueError):
        size_value = None
    if size_value not in SIZES:
        problems.append(f"SIZE must be one of {SIZES}, not {size!r}")
    if kind not in M.KINDS:
        problems.append(f"CLASSIFIER must be one of {M.KINDS}, not {kind!r}")
    for name, value in (("EMBEDDING_PATH", embedding_path), ("CLASSIFIER_PATH", classifier_path),
                        ("OUTPUT_DIR", out_dir)):
        if not isinstance(value, str) or not value.strip():
            problems.append(f"{name} must be a non-empty path")
    if problems:
        raise ValueError("; ".join(problems) + "\n" + USAGE)
    return mode, size_value, kind, embedding_path, classifier_path, out_dir


def train_then_serve(mode: str, size, kind: str, embedding_path: str, classifier_path: str, out_dir: str,
                     *, corpus: Callable[[], DataFrame], rules: Callable[[], TextRules],
                     lines: Callable[[], DataFrame], checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Train (in ``train`` mode) and then serve the stream of ``lines``.

    ``corpus``, ``rules`` and ``lines`` are functions giving the labelled
    export, the cleaning rules and the streaming DataFrame of message lines;
    none is called before the arguments pass.
    """
    mode, size, kind, embedding_path, classifier_path, out_dir = validate_arguments(
        mode, size, kind, embedding_path, classifier_path, out_dir)
    text_rules = rules()
    if mode == "train":
        training.train_models(corpus(), text_rules, [kind], embedding_path, {kind: classifier_path}, size)
    return jobs.serve_stream_scores(lines(), text_rules, embedding_path, kind, classifier_path, out_dir,
                                    checkpoint, trigger)
