"""Column expressions and small helpers shared by the text operators.

Words are runs of characters other than the space and the control characters
U+0009 to U+000D; every operator of this package splits text the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import scratch_path

SPACE_CLASS = r"[\x20\x09-\x0D]"
NON_SPACE_CLASS = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; no words for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_CLASS + "+")).otherwise(
        F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_CLASS + "+"))).otherwise(0).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor repeats only the step after it, and
    gives a table that is used twice a single computation.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a Python function to each row of ``df`` in Arrow batches.

    ``start`` runs once per task and returns the row function, which receives
    the row's values in column order and returns one tuple laid out as
    ``schema``. Rows are handled one at a time, so a task holds one batch.
    """
    arrow_schema = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = start()
        for batch in batches:
            done = [row(*(v.as_py() for v in values)) for values in zip(*batch.columns, strict=True)]
            columns = zip(*done, strict=True) if done else [[] for _ in arrow_schema]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow_schema, strict=True)],
                schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
