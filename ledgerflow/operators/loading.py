"""Turn landing files into typed batches for the detail tables and the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import DM_F101_ROUND_F, F101_MEASURES, ROUTABLE_TABLES
from ledgerflow.functions.money import MONEY
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.operators.validate import check_fields, routed_lines, typed
from ledgerflow.sources.landing import data_lines, decode_lines, file_info, headers

BATCH_ORDER = ["loaded_at", "src_file", "src_line"]


def checked_lines(landing: DataFrame, table: str) -> DataFrame:
    """Data lines of the files routed to `table`, with field texts and failed checks."""
    contract = ROUTABLE_TABLES[table]
    _, lines = routed_lines(landing, {table: contract})
    return check_fields(lines, contract)


def failures_of(checked: DataFrame) -> DataFrame:
    """(file_name, line_no, column_name, reason) of each failed check."""
    return checked.select("file_name", "line_no", F.explode("failures").alias("f")).select(
        "file_name", "line_no", "f.column_name", "f.reason")


def f101_lines(landing: DataFrame) -> DataFrame:
    """Report-file lines with field texts and the failures that reject a report line.

    Report lines need their period, chapter, ledger account and type; any
    value must convert; the ledger account may not exceed 5 characters.
    """
    files = landing.filter(F.lower(F.col("file_name")).startswith("dm_f101_round_f")
                           & F.lower(F.col("file_name")).endswith(".csv"))
    info = file_info(files, {DM_F101_ROUND_F.name: DM_F101_ROUND_F}).withColumn("encoding", F.lit("UTF-8"))
    decoded = decode_lines(files, info)
    lines = data_lines(decoded, headers(decoded))
    chk = check_fields(lines, DM_F101_ROUND_F)
    keep = F.filter(F.col("failures"), lambda x: (x["reason"] != "width") | (x["column_name"] == "ledger_account"))
    return chk.withColumn("failures", keep)


def f101_rows(checked: DataFrame) -> DataFrame:
    """Delivered Form 101 rows from checked report lines, one per (from_date, to_date, ledger_account)."""
    ok = checked.filter(F.size("failures") == 0)
    c = DM_F101_ROUND_F
    cols = []
    for col in c.columns:
        v = F.col(f"v_{col.name}")
        if col.name in F101_MEASURES:
            present = F.array_contains(F.col("header"), F.lit(col.name))
            cols.append(F.when(present, typed(v, col.dtype).cast(MONEY)).otherwise(F.lit(0).cast(MONEY)).alias(col.name))
        elif col.dtype.simpleString() == "string":
            cols.append(F.trim(v).alias(col.name))
        else:
            cols.append(typed(v, col.dtype).cast(col.dtype).alias(col.name))
    rows = ok.select(*cols, F.col("file_arrived_at").alias("loaded_at"), F.col("file_name").alias("src_file"),
                     F.col("line_no").alias("src_line"))
    return latest_per_key(rows, ["from_date", "to_date", "ledger_account"], BATCH_ORDER).select(*c.names)
