"""Load landing files continuously: each arriving micro-batch of complete files goes through the directory load.

The load closes every file with a log entry and skips files that have one, so a file is loaded once even when a batch is
replayed after a restart from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.load_jobs import load_files
from ledgerflow.sources.warehouse import AuditLog, Warehouse


def start_landing_stream(landing_stream: DataFrame, wh: Warehouse, log: AuditLog, checkpoint: str) -> StreamingQuery:
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.cache()
        load_files(wh, log, lines)
        lines.unpersist()

    return (landing_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
            .trigger(availableNow=True).start())
