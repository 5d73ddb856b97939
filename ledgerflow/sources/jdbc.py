"""Write a report to a relational database table in batches and read it back over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types for the report's text columns; Spark's defaults map strings to CLOB on some databases.
F101_COLUMN_TYPES = "chapter VARCHAR(4), ledger_account VARCHAR(5), characteristic VARCHAR(4)"


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                column_types: str | None = None, properties: dict | None = None) -> None:
    """Replace `table` with the rows of `df`, inserting `batch_size` rows per round trip.

    Each Spark partition writes over its own connection; the table is
    truncated rather than dropped when it exists, so its definition stays.
    """
    w = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size).option("truncate", "true"))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
               properties: dict | None = None) -> DataFrame:
    """Read `table`, split into `num_partitions` ranges of a numeric column when one is given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
