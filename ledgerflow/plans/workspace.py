"""Where jobs keep their warehouse when run as self-contained reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.warehouse import AuditLog, Warehouse


def new_warehouse(spark: SparkSession, name: str, given: str | None = None) -> tuple[Warehouse, AuditLog]:
    """A fresh warehouse in the checkpoint folder, which the cluster shares; it begins with the tables in `given`."""
    wh = Warehouse(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/warehouse-{name}-{uuid.uuid4().hex[:10]}", given)
    return wh, AuditLog(wh)


def side_by_side(*jobs: Callable[[], object]) -> None:
    """Run several Spark jobs at once, so that small ones don't wait for each other; fails if one does, once all have ended."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(job) for job in jobs]
    for job in running:
        job.result()
