"""Read the typed detail tables and reduce them to their current rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import DETAIL_TABLES, LINEAGE


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A detail or landing table stored as Parquet under `folder`."""
    return spark.read.parquet(table_path(folder, name))


def current_rows(df: DataFrame, key: list[str] | tuple[str, ...], keep_lineage: bool = False) -> DataFrame:
    """One row per key: the latest delivery, by greatest (loaded_at, src_line).

    Rows tied on both are repeated deliveries of one line and are identical,
    so any of them serves. Written as a hash aggregate with max_by rather than
    a sorted window: the partial aggregate collapses a hot key on the map side
    before the shuffle.
    """
    keep = [c for c in df.columns if keep_lineage or c not in LINEAGE]
    others = [c for c in keep if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("loaded_at", "src_line"))
    out = df.groupBy(*key).agg(latest.alias("_row")).select(*key, "_row.*")
    return out.select(*keep)


def current_table(spark: SparkSession, folder: str, name: str, keep_lineage: bool = False) -> DataFrame:
    """The current rows of a keyed detail table; postings (no key) come back whole."""
    df = read_table(spark, folder, name)
    key = DETAIL_TABLES[name].key
    if not key:
        return df if keep_lineage else df.drop(*[c for c in LINEAGE if c in df.columns])
    return current_rows(df, key, keep_lineage)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` only when it holds at most `max_rows` rows.

    Dimension tables (rates, currencies, the chart of accounts) are small by
    nature, but that is checked rather than assumed: at most `max_rows` + 1 rows
    are counted and, above the bound, the frame is returned as is and the join
    shuffles. Nothing is cached, so later deliveries are seen.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
