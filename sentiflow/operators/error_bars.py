"""Error ranges for model metrics by a Poisson bootstrap.

In a resample, each hold-out line counts as often as a Poisson draw says. The
draw follows from the seed, the resample and the line's number alone, so all
models are judged on the same resamples, reruns agree, and all resamples are
counted in one pass over the pairs without sorting or shuffling them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.metrics import compare_models, metrics_from_counts

RESAMPLES = 1000
CELLS = ["n00", "n01", "n10", "n11"]
METRICS = ["accuracy", "precision_0", "precision_1", "recall_0", "recall_1", "f1_0", "f1_1"]

#: Upper ends of the parts of [0, 2**64) that stand for 0, 1, 2 ... draws at a mean of 1.
_ENDS = np.array([int(min(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)), 1 - 2**-53) * 2**64) for n in range(16)],
                 dtype=np.uint64)


def poisson_draws(lines: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each line (row) counts in each resample (column)."""
    with np.errstate(over="ignore"):
        x = np.add.outer(lines.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                         np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) + np.uint64(seed)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_ENDS, x ^ (x >> np.uint64(31)), side="right")


def resampled_counts(pairs: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Confusion counts (n00 to n11: label, then prediction) per model and resample."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for at in range(0, len(part), 2000):
                rows = part.iloc[at:at + 2000]
                draws = poisson_draws(rows.line_no.to_numpy(), resamples, seed)
                cells = (2 * rows.label + rows.prediction).to_numpy()
                for model, places in rows.groupby("model").indices.items():
                    total = totals.setdefault(model, np.zeros((resamples, 4), dtype=np.int64))
                    for cell in range(4):
                        total[:, cell] += draws[places[cells[places] == cell]].sum(axis=0)
        for model, total in totals.items():
            yield pd.DataFrame(total, columns=CELLS).assign(model=model, resample=range(resamples))

    schema = "n00 long, n01 long, n10 long, n11 long, model string, resample int"
    valid = pairs.where("label IN (0, 1) AND prediction IN (0, 1)").select("line_no", "model", "label", "prediction")
    return (valid.mapInPandas(count, schema).groupBy("model", "resample").agg(*[F.sum(c).alias(c) for c in CELLS]))


def _one_metric_a_row(by_label: DataFrame, keys: list[str]) -> DataFrame:
    """From a row per label to a row per metric."""
    named = [F.struct(F.concat(F.lit(f"{name}_"), F.col("label").cast("int").cast("string")).alias("metric"), F.col(name).alias("value"))
             for name in ("precision", "recall", "f1")]
    overall = F.struct(F.when(F.col("label") == 0, F.lit("accuracy")).alias("metric"), F.col("accuracy").alias("value"))
    return by_label.select(*keys, F.inline(F.array(*named, overall))).where("metric IS NOT NULL")


def error_bars(pairs: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per model and metric: its value, the middle 95 % of its resamples, and how often no model was better.

    ``pairs`` holds line_no, model, label and prediction, as ``metrics.eval_pairs`` gives them.
    """
    drawn = _one_metric_a_row(metrics_from_counts(resampled_counts(pairs, resamples, seed), ["model", "resample"]),
                              ["model", "resample"])
    best = F.max("value").over(Window.partitionBy("resample", "metric"))
    ranges = (drawn.withColumn("is_best", (F.col("value") == best).cast("double")).groupBy("model", "metric")
              .agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"), F.avg("is_best").alias("best_share")))
    return _one_metric_a_row(compare_models(pairs), ["model"]).join(ranges, ["model", "metric"]).select(
        "model", "metric", "value", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"), "best_share")
