"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("ft_posting_f", "md_account_d", "ft_balance_f", "md_currency_d",
          "md_exchange_rate_d", "md_ledger_account_s", "landing_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, repr(round(v, 9)))
    if isinstance(v, decimal.Decimal):
        return (1, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    return (1, str(v))


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    con = duck(folder)
    got = sorted(rows_of_spark(spark_df.select(*columns) if columns else spark_df))
    want = sorted(rows_of_duck(con, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
