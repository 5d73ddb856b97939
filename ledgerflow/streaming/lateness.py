"""Daily turnover from a posting stream with a lateness limit; rows beyond it are set aside.

A row is late when its date lies more than the allowed days before the greatest
file date among all files that were loaded no later than its own. So whether it is
late depends on its date and its file's load time only. Each micro-batch stores its
totals by these two, and the dates of its files; what is late is told when the
totals are read, so files loaded at the same time count together, also when they
come in different batches. A batch that is replayed replaces what it stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import MONEY
from ledgerflow.functions.text import posting_file_date
from ledgerflow.operators.legs import daily_turnover
from ledgerflow.sources.tables import bounded_broadcast
from ledgerflow.sources.warehouse import Warehouse

TOTALS, FILES = "posting_totals", "posting_files"
LOAD_ROWS = 200_000


def apply_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    # A batch is one partition, and both are written as their aggregate dealt them.
    number = F.lit(batch_id).alias("batch")
    wh.replace(FILES, batch.groupBy("loaded_at").agg(F.max(posting_file_date(F.col("src_file"))).alias("file_date")).select("*", number), [batch_id], balanced=False)
    wh.replace(TOTALS, daily_turnover(batch, "loaded_at").select("*", number), [batch_id], balanced=False)


def start_late_quarantine_stream(postings_stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    return (postings_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: apply_batch(wh, df, i)).trigger(availableNow=True).start())


def watermarks(wh: Warehouse, lateness_days: int = 10) -> DataFrame:
    """(loaded_at, watermark) for every load: one row per time at which files were loaded."""
    loads = wh.read(FILES).groupBy("loaded_at").agg(F.max("file_date").alias("file_date"))
    so_far = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bounded_broadcast(loads.select("loaded_at", F.date_sub(F.max("file_date").over(so_far), lateness_days).alias("watermark")), LOAD_ROWS)


def turnover_result(wh: Warehouse, lateness_days: int = 10) -> DataFrame:
    """Daily turnover over the rows that were not late."""
    totals = wh.read(TOTALS).join(watermarks(wh, lateness_days), "loaded_at", "left")
    on_time = F.coalesce(F.col("on_date") >= F.col("watermark"), F.lit(True))
    return totals.filter(on_time).groupBy("on_date", "account_rk").agg(
        F.sum("debet_amount").cast(MONEY).alias("debet_amount"), F.sum("credit_amount").cast(MONEY).alias("credit_amount"))


def set_aside(wh: Warehouse, postings: DataFrame, lateness_days: int = 10) -> DataFrame:
    """Store the late ones of the given arrived postings, unchanged, in the table late_postings, which is returned."""
    late = postings.join(watermarks(wh, lateness_days), "loaded_at").filter(F.col("oper_date") < F.col("watermark"))
    wh.replace_all("late_postings", late.select(*postings.columns))
    return wh.read("late_postings")
