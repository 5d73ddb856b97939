"""Stored tables as partitioned Parquet folders, and the audit log.

Marts are partitioned by day, reports by period, and keyed tables by a hash bucket
of their key. Tables that grow by loads get new partitions with each load, so loads
that overlap don't meet. Every write is a dynamic partition overwrite: all files
are complete before the first one replaces an old partition, only partitions with
new rows are touched, and a job may read what it replaces. A partition that loses
all its rows gets one marked as a gap, which reading skips.

Loads that merge rows into the same bucket of a keyed table must not overlap.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import DETAIL_TABLES, DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, DM_F101_ROUND_F
from ledgerflow.functions.text import posting_file_date
from ledgerflow.operators.merge import merged
from ledgerflow.sources.tables import bounded_broadcast, current_rows, table_path

BUCKETS = 32
GAP = "_gap"
FILE_ROWS = 200_000

# An id is the number of a reserved range, a task's place in it and the row's place in the task.
RANGE_TASKS, TASK_ROWS = 1 << 10, 1 << 28


def _bucket(*key: str) -> Callable[[], Column]:
    return lambda: F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def _period() -> Column:
    return F.concat_ws("_", "from_date", "to_date")


# The partition column of each table, and how it is derived where it isn't one of the table's own.
PARTITIONS: dict[str, tuple[str, Callable[[], Column] | None]] = {
    "md_account_d": ("bucket", _bucket("account_rk")),
    "ft_balance_f": ("bucket", _bucket("account_rk")),
    "stream_latest_balance": ("bucket", _bucket("account_rk")),
    "dm_account_turnover_f": ("on_date", None),
    "dm_account_balance_f": ("on_date", None),
    "dm_account_balance_daily": ("on_date", None),
    "dm_f101_round_f": ("period", _period),
    "f101_snapshot": ("period", _period),
    "stream_turnover_totals": ("batch", None),
    "posting_totals": ("batch", None),
    "posting_files": ("batch", None),
}
ONE_PARTITION = ("bucket", lambda: F.lit(0))
# Tables that grow: what the name of a load's partitions begins with.
GROWING: dict[str, Callable[[], Column]] = {
    "ft_posting_f": lambda: F.coalesce(posting_file_date(F.col("src_file")).cast("string"), F.lit("undated")),
    "quarantine": lambda: F.lit("load"),
    "changed_accounts": lambda: F.lit("load"),
    "etl_log": lambda: F.lit("load"),
}
DECLARED = {**DETAIL_TABLES, **{t.name: t for t in (DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, DM_F101_ROUND_F)}}
LINEAGE_COLUMNS = ", src_file string, src_line int, loaded_at timestamp_ntz"


def _among(name: str, values: Collection) -> Column:
    """Whether column `name` has one of `values`, null included."""
    found = F.coalesce(F.col(name).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(name).isNull() if None in values else found


class Warehouse:
    """The tables below `root`.

    One that was never changed here is read from `given`, a folder of Parquet
    tables. Without such a folder the detail tables begin empty.
    """

    def __init__(self, spark: SparkSession, root: str, given: str | None = None):
        self.spark, self.root, self.given = spark, root.rstrip("/"), given

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _file_system(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def stored(self, table: str) -> bool:
        """Whether anything was written to `table` here."""
        path, files = self._file_system(self.path(table))
        return bool(files.exists(path)) and any(f.getPath().getName()[0] not in "._" for f in files.listStatus(path))

    def _layout(self, table: str) -> tuple[str, Callable[[], Column] | None]:
        if table in GROWING:
            return "part", lambda: F.concat_ws("_", GROWING[table](), F.lit(self.reserve(f"{table}_parts")))
        return PARTITIONS.get(table, ONE_PARTITION)

    def partitions(self, table: str) -> DataFrame:
        """The stored rows with their partition column."""
        return self.spark.read.parquet(self.path(table)).filter(F.col(GAP).isNull()).drop(GAP)

    def read(self, table: str) -> DataFrame:
        """The rows of `table`, declared columns first."""
        if self.stored(table):
            name, derived = self._layout(table)
            rows = self.partitions(table).drop(name) if derived else self.partitions(table)
            first = [c for c in DECLARED[table].names if c in rows.columns] if table in DECLARED else []
            return rows.select(*first, *[c for c in rows.columns if c not in first])
        if self.given is not None:
            return self.spark.read.parquet(table_path(self.given, table))
        if table in DETAIL_TABLES:
            return self.spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DETAIL_TABLES[table].schema) + LINEAGE_COLUMNS)
        raise KeyError(f"nothing is stored as {table} below {self.root}")

    def save(self, table: str, rows: DataFrame, balanced: bool = True) -> None:
        """Write the partitions that `rows` fall into: new ones for a table that grows, else in place of the old."""
        name, derived = self._layout(table)
        if derived and name not in rows.columns:
            rows = rows.withColumn(name, derived())
        if GAP not in rows.columns:
            rows = rows.withColumn(GAP, F.lit(None).cast("boolean"))
        if not self.stored(table):
            # A table that never had a row can be read, too.
            rows = rows.unionByName(self.spark.createDataFrame(pa.table({GAP: [True]})), allowMissingColumns=True)
        # Few files a partition, and large partitions over many tasks.
        rows = rows.hint("rebalance", name) if balanced else rows
        rows.write.partitionBy(name).mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(self.path(table))

    def replace(self, table: str, rows: DataFrame, partitions: Collection = (), balanced: bool = True) -> None:
        """Put `rows` in place of all partitions that they fall into, and of `partitions`, with or without rows.

        Rows need not be `balanced` where few tasks hold rows of a partition, or where a file from each costs less than a shuffle.
        """
        name, derived = self._layout(table)
        if partitions:
            kept = rows if derived is None or name in rows.columns else rows.withColumn(name, derived())
            kind = kept.schema[name].dataType
            # As an Arrow table they are part of the plan; a list of rows would take Python tasks.
            gaps = self.spark.createDataFrame(pa.table({name: list(partitions), GAP: [True] * len(partitions)}))
            gaps = gaps.withColumn(name, F.col(name).cast(kind))
            rows = kept.withColumn(GAP, F.lit(None).cast("boolean")).unionByName(gaps, allowMissingColumns=True)
        self.save(table, rows, balanced)

    def replace_all(self, table: str, rows: DataFrame) -> None:
        """Make `rows` the whole table; they may be read from it."""
        name, _ = self._layout(table)
        old = [r[0] for r in self.partitions(table).select(name).distinct().collect()] if self.stored(table) else []
        self.replace(table, rows, old)

    def merge(self, table: str, batch: DataFrame, key: list[str]) -> dict[str, int]:
        """Insert or update rows by `key`, writing only the partitions that hold a row of `batch`.

        `batch` has one row per key and all stored columns, and a key always falls
        into the same partition. Returns how many rows were inserted and updated,
        counted while they are written.
        """
        name, derived = self._layout(table)
        batch = batch.withColumn(name, derived()) if derived else batch
        if self.stored(table):
            old = self.partitions(table).filter(_among(name, [r[0] for r in batch.select(name).distinct().collect()]))
        elif table in DETAIL_TABLES:
            old = current_rows(self.read(table), key, keep_lineage=True).withColumn(name, derived())
        else:
            old = batch.limit(0)
        counts = Observation()
        rows = merged(old, batch.select(*old.columns), key).observe(
            counts, F.count_if(F.expr("in_batch and not in_target")).alias("inserted"), F.count_if(F.expr("in_batch and in_target")).alias("updated"))
        self.save(table, rows.drop("in_batch", "in_target"))
        return counts.get

    def change(self, table: str, hit: Column, to: dict[str, Column] | None = None) -> int:
        """Set columns of the rows that match `hit`, or delete these rows; returns how many there were.

        Only partitions that hold a match are written; a table that is still read from
        the given folder is stored here as it is after the change.
        """
        name, derived = self._layout(table)
        hit = F.coalesce(hit, F.lit(False))
        changed = lambda rows: rows.filter(~hit) if to is None else rows.withColumns(
            {c: F.when(hit, value).otherwise(F.col(c)) for c, value in to.items()})
        if not self.stored(table) and self.given is not None:
            counts = Observation()
            self.save(table, changed(self.read(table).observe(counts, F.count_if(hit).alias("n"))), balanced=False)
            return counts.get["n"]
        matching = {r[0]: r[1] for r in self.partitions(table).filter(hit).groupBy(name).count().collect()}
        if matching:
            self.replace(table, changed(self.partitions(table).filter(_among(name, matching))), matching)
        return sum(matching.values())

    def keep_numbered(self, table: str, *spread: Column) -> None:
        """Store `table` here with an `id` for every row, if it is still read from the given folder."""
        if not self.stored(table) and self.given is not None:
            self.save(table, self.numbered(table, self.read(table), *spread), balanced=False)

    def replace_files(self, table: str, rows: DataFrame, files: DataFrame, column: str) -> None:
        """Add `rows`, in place of all stored rows whose `column` names one of `files`, a frame of that column.

        When it ends between the two steps, doing it again repairs the table.
        """
        if self.stored(table):
            name, _ = self._layout(table)
            files = bounded_broadcast(files.select(column), FILE_ROWS)
            old = self.partitions(table)
            stale = [r[0] for r in old.join(files, column, "left_semi").select(name).distinct().collect()]
            if stale:
                self.replace(table, old.filter(_among(name, stale)).join(files, column, "left_anti").select(*old.columns), stale)
        self.save(table, rows, balanced="id" not in rows.columns)

    def numbered(self, table: str, rows: DataFrame, *spread: Column) -> DataFrame:
        """`rows` dealt over all tasks by `spread`, with an `id` that no other load of `table` gives, also when loads overlap.

        Ids belong to the task that writes them: store the result as it is, without another shuffle.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ranges = [self.reserve(table) for _ in range(0, tasks, RANGE_TASKS)]
        task, row = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        first = F.element_at(F.array(*[F.lit(r).cast("long") for r in ranges]), (F.floor(task / RANGE_TASKS) + 1).cast("int"))
        number = (first * RANGE_TASKS + task % RANGE_TASKS) * TASK_ROWS + row
        fits = F.when(row < TASK_ROWS, number).otherwise(F.raise_error(F.lit("too many rows in one task: raise spark.sql.shuffle.partitions")).cast("long"))
        return rows.repartition(tasks, *spread).select(fits.alias("id"), *rows.columns)

    def reserve(self, table: str) -> int:
        """The number of a range of ids. Only one writer can create the file that is named for it."""
        folder, files = self._file_system(f"{self.root}/_ids/{table}")
        number = max((int(f.getPath().getName()) for f in files.listStatus(folder)), default=-1) + 1 if files.exists(folder) else 0
        while True:
            path, _ = self._file_system(f"{self.root}/_ids/{table}/{number}")
            try:
                files.create(path, False).close()
                return number
            except Py4JJavaError:
                if not files.exists(path):
                    raise
                number += 1


class AuditLog:
    """One entry per step of a job, and one that closes each loaded file, in the table etl_log."""

    TABLE = "etl_log"
    FILE = ("file_name string, status string, target_table string, encoding string, fingerprint bigint, "
            "rows_read bigint, rows_loaded bigint, rows_rejected bigint")

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.entries: list[tuple] = []
        self.ids: Iterator[int] | None = None

    def log(self, severity: str, message: str) -> None:
        if self.ids is None:
            self.ids = itertools.count(self.warehouse.reserve(self.TABLE) * RANGE_TASKS * TASK_ROWS)
        self.entries.append((next(self.ids), dt.datetime.now(dt.UTC).replace(tzinfo=None), severity, message))

    def info(self, message: str) -> None:
        self.log("INFO", message)

    def warning(self, message: str) -> None:
        self.log("WARNING", message)

    def error(self, message: str) -> None:
        self.log("ERROR", message)

    def flush(self) -> None:
        """Store the entries gathered so far."""
        if self.entries:
            rows = self.warehouse.spark.createDataFrame(self.entries, "id bigint, log_time timestamp_ntz, severity string, message string")
            self.warehouse.save(self.TABLE, rows.coalesce(1), balanced=False)
            self.entries = []

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start and the end of a step, or its failure; all entries are stored when it ends either way."""
        self.info(f"{name}: start")
        try:
            yield
            self.info(f"{name}: end")
        except Exception as e:
            self.error(f"{name}: failed: {type(e).__name__}: {e}")
            raise
        finally:
            self.flush()

    def close_files(self, files: DataFrame) -> None:
        """Add the closing entry of each file; `files` has the columns of FILE."""
        counts = F.format_string("%s: %d lines read, %d loaded, %d rejected", "target_table", "rows_read", "rows_loaded", "rows_rejected")
        text = (F.when(F.col("status") == "loaded", counts).when(F.col("status") == "skipped", "its name matches no table")
                .otherwise(F.concat(F.lit("the load into "), "target_table", F.lit(" broke off"))))
        severity = F.when(F.col("status") == "loaded", F.when(F.col("encoding") == "UTF-8", "INFO").otherwise("WARNING")).when(
            F.col("status") == "skipped", "WARNING").otherwise("ERROR")
        read_as = F.when(F.col("encoding") != "UTF-8", F.concat(F.lit(", read as "), "encoding")).otherwise("")
        rows = files.select(
            F.localtimestamp().alias("log_time"), severity.alias("severity"),
            F.concat(F.lit("file "), "file_name", F.lit(" "), "status", F.lit(": "), text, read_as).alias("message"), *files.columns)
        self.warehouse.save(self.TABLE, self.warehouse.numbered(self.TABLE, rows, F.col("file_name")), balanced=False)

    def read(self) -> DataFrame:
        """All entries; the columns about files are null in entries about other steps."""
        names = ["id", "log_time", "severity", "message"]
        spark = self.warehouse.spark
        whole = spark.createDataFrame([], f"id bigint, log_time timestamp_ntz, severity string, message string, {self.FILE}")
        if not self.warehouse.stored(self.TABLE):
            return whole
        rows = spark.read.schema(whole.schema).parquet(self.warehouse.path(self.TABLE)).filter("id is not null")
        return rows.select(*names, *whole.columns[len(names):])

    def closed_files(self) -> DataFrame:
        """The last closing entry of every file."""
        rows = self.read().filter("file_name is not null")
        last = F.max_by(F.struct(*[c for c in rows.columns if c != "file_name"]), F.struct("log_time", "id"))
        return rows.groupBy("file_name").agg(last.alias("entry")).select("file_name", "entry.*").select(*rows.columns)
