"""Intermediate results in the shared folder, and connected components."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir, ensure_checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path in the folder that the cluster shares; a local one only where the session names none."""
    base = checkpoint_dir(spark) or ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="ledgerflow-"))
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "step") -> DataFrame:
    """`df` written as Parquet to the shared folder and read back, so that later steps don't recompute it."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_files(files: DataFrame, path: str = "path") -> DataFrame:
    """`files`, one row per file, dealt over all tasks of a shuffle: the rows are tiny, the files behind them are not.

    A given number of partitions keeps adaptive execution from joining them into one.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), path)


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable over links (a, b); nodes without a link are absent.

    Every pass hangs the neighbours of a node below the smallest of them, first
    the larger and then the smaller ones, until nothing moves. Passes grow with
    the logarithm of the longest chain. A node with very many links is reduced
    on the map side before the shuffle.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").union(low)
        edges = stored(small.distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
