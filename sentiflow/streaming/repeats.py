"""Pass on a live line once while copies of it keep arriving."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentiflow.streaming.jobs import start_stream
from sentiflow.streaming.topics import batch_clock, forget_after

#: Arrival batches for which a line is remembered; ten minutes.
ALLOWANCE = 60
#: Lines are remembered in so many groups, by a hash of their text. A running query's checkpoint depends on it.
GROUPS = 256


def drop_repeats(lines: DataFrame, allowance: int = ALLOWANCE, groups: int = GROUPS) -> DataFrame:
    """line_id, batch_no and line of the lines that repeat no recent one.

    A line repeats another with exactly the same text that came in the same
    batch with a lower line_id or up to ``allowance`` batches before, whether
    or not that one was itself a repeat. Lines must come in the order of
    batch_no. Only the last batch of each text is remembered, and only until
    the text has been absent for ``allowance`` batches. Many texts share a
    group, so that a micro-batch costs a few hundred calls, however many
    different lines it brings.
    """
    def first_ones(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        firsts = []  # the lowest line_id of each line in each batch
        for part in parts:
            firsts.append(part.groupby(["line", "batch_no"], as_index=False).line_id.min())
        seen = pd.concat(firsts).groupby(["line", "batch_no"], as_index=False).line_id.min()
        seen["known"] = False
        if state.exists:
            texts, batches = state.get
            known = pd.DataFrame({"line": list(texts), "batch_no": list(batches), "line_id": -1, "known": True})
            seen = pd.concat([known, seen])
        # what is remembered of a batch comes before lines of the same batch in a later micro-batch
        seen = seen.sort_values(["line", "batch_no", "known"], ascending=[True, True, False])
        before = seen.groupby("line").batch_no.shift()
        found = seen[~seen.known & ~(seen.batch_no - before <= allowance)]
        last = seen.drop_duplicates("line", keep="last")
        newest = int(last.batch_no.max())
        last = last[last.batch_no >= newest - allowance]
        state.update((last.line.tolist(), last.batch_no.tolist()))
        forget_after(state, newest + allowance)
        if len(found):
            yield found[["line_id", "batch_no", "line"]]

    grouped = (batch_clock(lines.select("line_id", "batch_no", "line"))
               .withColumn("line_group", F.pmod(F.xxhash64("line"), F.lit(groups))).groupBy("line_group"))
    return grouped.applyInPandasWithState(first_ones, "line_id long, batch_no long, line string",
                                          "lines array<string>, last_batches array<long>", "append",
                                          GroupStateTimeout.EventTimeTimeout)


def start_without_repeats(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                          allowance: int = ALLOWANCE) -> StreamingQuery:
    """Store the lines that repeat no recent one; a restart neither repeats nor loses any."""
    return start_stream(drop_repeats(lines, allowance).writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)
