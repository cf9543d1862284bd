"""Compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math

import duckdb

VIEWS = ("corpus", "holdout", "holdout_scores", "feed", "word_vectors", "lexicon", "stop_words")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sortable(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=sortable)
