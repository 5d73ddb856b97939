"""Keyed merges: latest row per key, upserts, and insert/update classification.

An upsert is expressed as a union of the stored rows and the batch followed by
one aggregate per key that keeps the batch's row when there is one. That is a
single shuffle with a map-side partial aggregate, rather than a full outer
join, and a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest `order` tuple; all columns kept."""
    others = [c for c in df.columns if c not in key]
    pick = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*key).agg(pick.alias("_r")).select(*key, "_r.*").select(*df.columns)


def merged(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """`upsert` with two more columns, in_target and in_batch, that tell where each key occurs."""
    cols = target.columns
    both = target.select(*cols, F.lit(0).alias("_src")).unionByName(batch.select(*cols, F.lit(1).alias("_src")))
    others = [c for c in cols if c not in key]
    pick = F.max_by(F.struct(*others), F.col("_src"))
    return both.groupBy(*key).agg(pick.alias("_r"), F.min("_src").alias("_first"), F.max("_src").alias("_last")).select(
        *key, "_r.*", (F.col("_first") == 0).alias("in_target"), (F.col("_last") == 1).alias("in_batch")).select(*cols, "in_target", "in_batch")


def upsert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Target rows with the batch merged in: a batch key takes all the batch row's values, nulls included.

    Both inputs must hold one row per key and share the column set.
    """
    return merged(target, batch, key).drop("in_target", "in_batch")


def split_new_existing(batch_keys: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Each distinct batch key marked 'update' when the target holds it, else 'insert'."""
    stored = target.select(*key).distinct().withColumn("_stored", F.lit(True))
    j = batch_keys.select(*key).distinct().join(stored, key, "left")
    action = F.when(F.col("_stored").isNotNull(), F.lit("update")).otherwise(F.lit("insert"))
    return j.select(*key, action.alias("action"))
