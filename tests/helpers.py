"""Comparison helpers: Spark results against SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

CORPUS_TABLES = ["onegram_counts", "twogram_counts", "ngram_records", "stop_words",
                 "pair_judgments", "documents", "books", "extra_stop_words"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run over the tables of folder ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CORPUS_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__,
                  round(v, 4) if isinstance(v, float) else (v if v is not None else 0))
                 for v in row)


def assert_rows_match(columns, got_rows, expected_columns, expected_rows,
                      rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> None:
    assert list(expected_columns) == list(columns), (list(expected_columns), list(columns))
    assert len(got_rows) == len(expected_rows), (len(got_rows), len(expected_rows))
    left = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)


def assert_same_as_sql(spark_df, base: str, sql: str, **tol) -> int:
    """The DataFrame holds the same multiset of rows as ``sql`` over ``base``."""
    names, expected = duckdb_rows(base, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert_rows_match(spark_df.columns, got, names, expected, **tol)
    return len(expected)
