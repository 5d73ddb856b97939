"""Read extract files from a folder into landing lines: (file_name, arrived_at, line_no, raw).

The text source splits files on line feeds only, keeping a carriage return
in the line so CRLF files stay detectable, and hands lines over as bytes
without decoding, so encodings are decided later per file. A large file is
read in parallel blocks; line numbers come from each block's row count and a
prefix sum over a file's blocks (one small row per block), never from
reading a file in one task.

Hadoop's line reader drops a UTF-8 byte-order mark at the start of a file,
so lines read this way never carry one: decoding is unaffected, but a
file's BOM flag cannot be reported from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import bounded_broadcast

# One row per file block is broadcast for numbering up to this many blocks.
BLOCK_BROADCAST_ROWS = 1_000_000


def landing_from_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    r = spark.read.option("lineSep", "\n")
    if glob:
        r = r.option("pathGlobFilter", glob)
    lines = r.text(path).select(
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    b = bounded_broadcast(blocks.select("file_name", "block", "first_rid", "offset"), BLOCK_BROADCAST_ROWS)
    j = lines.join(b, ["file_name", "block"])
    line_no = (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).cast("int")
    return j.select("file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), line_no.alias("line_no"), "raw")


def write_one_file(lines: DataFrame, path: str, header: str) -> None:
    """Write a frame of one text column as a single file at `path`, after a header line.

    Tasks write their parts side by side; the parts are then joined as bytes.
    """
    spark = lines.sparkSession
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    lines.write.text(parts)
    hadoop = spark._jvm.org.apache.hadoop
    place = hadoop.fs.Path(parts)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(hadoop.fs.Path(path), True)
    try:
        out.write(bytearray(f"{header}\n".encode()))
        for part in sorted(str(f.getPath()) for f in files.listStatus(place) if f.getPath().getName().startswith("part-")):
            source = files.open(hadoop.fs.Path(part))
            hadoop.io.IOUtils.copyBytes(source, out, 1 << 16, False)
            source.close()
    finally:
        out.close()
