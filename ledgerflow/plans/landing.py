"""Reports over the landing area: routing, encodings, parsed fields, inferred types and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import validate as VAL
from ledgerflow.plans.load_jobs import load_files
from ledgerflow.plans.workspace import new_warehouse
from ledgerflow.sources import landing as LND
from ledgerflow.sources.tables import read_table


def _landing(spark, folder):
    return read_table(spark, folder, "landing_lines")


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Target table of each landing file from its name; files naming no table get null and are logged."""
    info = LND.file_info(_landing(spark, folder))
    _, log = new_warehouse(spark, "route")
    none = F.lit(None).cast("long")
    log.close_files(info.filter(F.col("target_table").isNull()).select(
        "file_name", F.lit("skipped").alias("status"), "target_table", "encoding", "fingerprint",
        none.alias("rows_read"), none.alias("rows_loaded"), none.alias("rows_rejected")))
    return info.select("file_name", "target_table", "n_lines", "arrived_at")


def detect_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file's encoding (UTF-8 or the ISO-8859-1 fallback), BOM and CRLF flags; fallbacks are logged."""
    info = LND.file_info(_landing(spark, folder))
    _, log = new_warehouse(spark, "encoding")
    n = info.filter(F.col("encoding") != LND.UTF8).count()
    log.warning(f"{n} file(s) are not valid UTF-8 and are read as ISO-8859-1")
    log.flush()
    return info.select("file_name", "encoding", "has_bom", "crlf", "n_invalid_lines")


def parse_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV landing file as (file, line, position, header name, value) text fields."""
    return LND.parse_extract_lines(_landing(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type per routed file and header column."""
    return VAL.infer_column_types(_landing(spark, folder))


def detect_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Date columns of routed files with their formats and impossible dates."""
    return VAL.detect_date_columns(_landing(spark, folder))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Routed files' headers matched to their tables' declared columns."""
    return VAL.conform_columns(_landing(spark, folder))


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of routed files that do not convert to their declared type."""
    return VAL.cast_rejects(_landing(spark, folder))


def null_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of routed files leaving a required or key column empty."""
    return VAL.null_key_rejects(_landing(spark, folder))


def width_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Text fields of routed files longer than their declared width."""
    return VAL.width_rejects(_landing(spark, folder))


def quarantine_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files; returns every line set aside with each reason it fails."""
    wh, log = new_warehouse(spark, "quarantine", folder)
    load_files(wh, log, _landing(spark, folder))
    with log.step("set aside report lines"):
        reports = _landing(spark, folder).filter(LND.route(F.col("file_name")) == "dm_f101_round_f")
        rows = VAL.quarantine_rows(reports)
        wh.replace_files("quarantine", rows.withColumn("target_table", F.lit("dm_f101_round_f")), reports.select("file_name").distinct(), "file_name")
    return wh.read("quarantine").select("file_name", "line_no", "column_name", "reason").distinct()
