"""The landing area: raw lines of extract files waiting to be loaded.

`landing_lines` holds one row per line: file_name, arrived_at, line_no (1 is
the header) and raw bytes without the line feed. Files are ';'-separated
text with a header and no quoting. This module routes files to tables by
name, decides each file's encoding, and turns lines into field arrays named
by the file's header. All of it is column expressions plus one small
per-file aggregate; no line is decoded on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import DETAIL_TABLES, ROUTABLE_TABLES
from ledgerflow.session import settled
from ledgerflow.sources.tables import bounded_broadcast

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = "EFBBBF"

# Bound on the number of files whose header table is broadcast to the lines.
FILE_BROADCAST_ROWS = 200_000


def route(file_name: Column, tables=ROUTABLE_TABLES) -> Column:
    """Target table of a file: its lower-cased name is T.csv, or starts with T_ and ends in .csv."""
    low = F.lower(file_name)
    out = F.lit(None).cast("string")
    for t in sorted(tables, key=len, reverse=True):
        hit = (low == F.lit(f"{t}.csv")) | (low.startswith(f"{t}_") & low.endswith(".csv"))
        out = F.when(hit, F.lit(t)).otherwise(out)
    return out


def _valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def file_info(lines: DataFrame, tables=ROUTABLE_TABLES) -> DataFrame:
    """One row per file: target table, line count, arrival, encoding, BOM and CRLF flags.

    A partial aggregate per file, so a very large file costs one row per
    map task in the shuffle.
    """
    bom = F.substring(F.col("raw"), 1, 3) == F.unhex(F.lit(BOM))
    cr = F.substring(F.col("raw"), -1, 1) == F.unhex(F.lit("0D"))
    g = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("arrived_at").alias("arrived_at"),
        F.count_if(~_valid_utf8(F.col("raw"))).alias("n_invalid_lines"),
        F.bool_or((F.col("line_no") == 1) & bom).alias("has_bom"),
        F.bool_or(cr).alias("crlf"),
        # The same for the same content, whatever the file's time.
        F.bit_xor(F.xxhash64("line_no", "raw")).alias("fingerprint"),
    )
    enc = F.when(F.col("n_invalid_lines") == 0, F.lit(UTF8)).otherwise(F.lit(LATIN1))
    # One small row per file, read by several steps (size check, join, summary).
    return settled(g.select(
        "file_name", route(F.col("file_name"), tables).alias("target_table"), "n_lines", "arrived_at",
        enc.alias("encoding"), F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"), "n_invalid_lines", "fingerprint",
    ))


def decode_lines(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Lines as text: the file's encoding applied, a leading BOM and a trailing CR removed.

    Returns file_name, target_table, encoding, arrived_at, line_no, text, fields
    (the text split on ';', empty strings kept).
    """
    i = bounded_broadcast(info.select("file_name", "target_table", "encoding", F.col("arrived_at").alias("file_arrived_at")),
                          FILE_BROADCAST_ROWS)
    j = lines.join(i, "file_name", "inner")
    # A byte-order mark is dropped from line 1, then a trailing carriage return from every line.
    j = j.withColumn("_raw", F.when((F.col("line_no") == 1) & (F.substring(F.col("raw"), 1, 3) == F.unhex(F.lit(BOM))),
                                    F.expr("substring(raw, 4)")).otherwise(F.col("raw")))
    j = j.withColumn("_raw", F.when(F.substring(F.col("_raw"), -1, 1) == F.unhex(F.lit("0D")),
                                    F.expr("substring(_raw, 1, octet_length(_raw) - 1)")).otherwise(F.col("_raw")))
    text = F.when(F.col("encoding") == UTF8, F.col("_raw").cast("string")).otherwise(F.decode(F.col("_raw"), LATIN1))
    return j.select(
        "file_name", "target_table", "encoding", "file_arrived_at", "line_no",
        text.alias("text"),
    ).withColumn("fields", F.split(F.col("text"), ";", -1))


def headers(decoded: DataFrame) -> DataFrame:
    """Per file: header names trimmed and lower-cased, in file order."""
    h = decoded.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(F.col("fields"), lambda x: F.lower(F.trim(x))).alias("header"))
    return settled(h)


def data_lines(decoded: DataFrame, hdr: DataFrame) -> DataFrame:
    """Data lines (line_no >= 2) with their file's header array attached (broadcast when small)."""
    return decoded.filter(F.col("line_no") >= 2).join(bounded_broadcast(hdr, FILE_BROADCAST_ROWS), "file_name", "left")


def field_rows(decoded: DataFrame) -> DataFrame:
    """One row per data line and field: position, header name (null past the header) and text ('' -> null)."""
    hdr = headers(decoded)
    d = data_lines(decoded, hdr)
    exploded = d.select("file_name", "line_no", "header", F.posexplode(F.col("fields")).alias("pos0", "value"))
    pos = (F.col("pos0") + 1).cast("int")
    return exploded.select(
        "file_name", "line_no", pos.alias("position"),
        F.try_element_at(F.col("header"), pos).alias("column_name"),
        F.nullif(F.col("value"), F.lit("")).alias("value"),
    )


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Every CSV landing file parsed into (file_name, line_no, position, column_name, value)."""
    csv = lines.filter(F.lower(F.col("file_name")).endswith(".csv"))
    info = file_info(csv)
    return field_rows(decode_lines(csv, info))


def detail_route(file_name: Column) -> Column:
    """Target among the six detail tables only (report files are not detail loads)."""
    return route(file_name, DETAIL_TABLES)
