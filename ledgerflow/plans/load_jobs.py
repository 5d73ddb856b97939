"""Jobs that load extract files into the detail tables.

Each job works on a `Warehouse` and writes an `AuditLog`. The functions that take
(spark, folder) make a fresh warehouse over the detail tables in `folder`, run the
job, and return what it stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import DETAIL_TABLES, KEYED_TABLES, LINEAGE
from ledgerflow.operators.changes import accounts_changed_by
from ledgerflow.operators.loading import checked_lines, failures_of
from ledgerflow.operators.merge import latest_per_key, split_new_existing
from ledgerflow.operators.validate import check_fields, typed_rows
from ledgerflow.plans.workspace import new_warehouse, side_by_side
from ledgerflow.session import settled, written
from ledgerflow.sources.files import landing_from_files
from ledgerflow.sources.landing import data_lines, decode_lines, file_info, headers
from ledgerflow.sources.tables import current_rows, read_table
from ledgerflow.sources.warehouse import AuditLog, Warehouse

POSTINGS = "ft_posting_f"
QUARANTINE = "quarantine"
CHANGES = "changed_accounts"
SUMMARY_COLUMNS = ["file_name", "target_table", "encoding", "rows_read", "rows_loaded", "rows_rejected", "status"]
ORDER = ["loaded_at", "src_file", "src_line"]


def spread() -> list:
    """How posting lines are dealt over tasks: whole files, very long ones in parts."""
    return [F.col("src_file"), F.floor(F.col("src_line") / 1_000_000)]


def store_rows(wh: Warehouse, table: str, rows: DataFrame, files: DataFrame) -> str:
    """Put accepted rows into their detail table; returns what happened, for the log.

    Rows of a keyed table replace the stored ones with their key, and the last line
    of a key wins. Postings have no key: they are all added, in place of those
    that an earlier load took from the same files.
    """
    if DETAIL_TABLES[table].key:
        key = list(DETAIL_TABLES[table].key)
        batch = latest_per_key(rows, key, ORDER)
        note_changes(wh, table, batch)
        counts = wh.merge(table, batch, key)
        return f"{counts['inserted']} keys inserted, {counts['updated']} updated"
    wh.keep_numbered(table, *spread())
    files = files.select(F.col("file_name").alias("src_file"))
    before = wh.read(table).join(files, "src_file", "left_semi").select(*rows.columns) if wh.stored(table) else rows.limit(0)
    note_changes(wh, table, rows.unionByName(before))
    wh.replace_files(table, wh.numbered(table, rows, *spread()), files, "src_file")
    return "postings added in place of earlier loads of their files"


def note_changes(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Remember which accounts' marts `rows` change and from which day on, before they are stored."""
    changed = accounts_changed_by(table, rows, wh.read("md_account_d"))
    if changed is not None:
        wh.save(CHANGES, changed)


def load_files(wh: Warehouse, log: AuditLog, landing: DataFrame, at_most: int | None = None) -> DataFrame:
    """Load every landing file that names a detail table; returns one row per file ever loaded or skipped.

    A file whose name and content are those of its last load is left alone, so a
    load that broke off goes on with the files that are missing. A table's files
    are loaded together; the last line of a key by arrival, file and line wins, as
    if they came one by one. Each file gets a closing log entry, also when its load
    fails. `at_most` loads only so many files, the earliest first.
    """
    with log.step("load files"):
        info = file_info(landing, DETAIL_TABLES)
        closed = log.closed_files().filter("status <> 'failed'").select("file_name", "fingerprint")
        pending = info.join(closed, ["file_name", "fingerprint"], "left_anti")
        if at_most is not None:
            pending = pending.orderBy("arrived_at", "file_name").limit(at_most)
        pending = settled(pending.select("file_name", "target_table", "encoding", "fingerprint", "arrived_at"))
        none = F.lit(None).cast("long")
        log.close_files(pending.filter("target_table is null").select(
            "file_name", F.lit("skipped").alias("status"), "target_table", "encoding", "fingerprint",
            none.alias("rows_read"), none.alias("rows_loaded"), none.alias("rows_rejected")))
        routed = pending.filter("target_table is not null")
        decoded = decode_lines(landing, routed)
        lines = data_lines(decoded, headers(decoded))
        present = {r[0] for r in routed.select("target_table").distinct().collect()}
        jobs = {table: partial(load_table, wh, log, lines.filter(F.col("target_table") == table), table, routed.filter(F.col("target_table") == table))
                for table in DETAIL_TABLES if table in present}
        # Accounts first, because what a rate changes is told by account.
        if "md_account_d" in jobs:
            jobs.pop("md_account_d")()
        side_by_side(*jobs.values())
    return load_summary(log)


def load_table(wh: Warehouse, log: AuditLog, lines: DataFrame, table: str, files: DataFrame) -> None:
    """Check the lines of one table's files, set the bad ones aside and store the others."""
    ending = ["file_name", "status", "target_table", "encoding", "fingerprint", "rows_read", "rows_loaded", "rows_rejected"]
    try:
        checked = written(check_fields(lines, DETAIL_TABLES[table]).drop("text", "fields", "header"), "lines")
        rejected = failures_of(checked).withColumn("target_table", F.lit(table))
        wh.replace_files(QUARANTINE, rejected, files, "file_name")
        log.info(f"{table}: {store_rows(wh, table, typed_rows(checked, DETAIL_TABLES[table]), files)}")
        counts = checked.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("read"), F.count_if(F.size("failures") > 0).alias("rejected"))
        read, bad = (F.coalesce(c, F.lit(0)) for c in ("read", "rejected"))
        log.close_files(files.join(counts, "file_name", "left").withColumns(
            {"status": F.lit("loaded"), "rows_read": read, "rows_loaded": read - bad, "rows_rejected": bad}).select(*ending))
    except Exception:
        none = F.lit(None).cast("long")
        log.close_files(files.withColumns({"status": F.lit("failed"), "rows_read": none, "rows_loaded": none, "rows_rejected": none}).select(*ending))
        raise


def load_summary(log: AuditLog) -> DataFrame:
    return log.closed_files().select(*SUMMARY_COLUMNS)


def load_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing file of `folder` into its detail tables."""
    wh, log = new_warehouse(spark, "load", folder)
    return load_files(wh, log, read_table(spark, folder, "landing_lines"))


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log entry that closes each file of a directory load."""
    wh, log = new_warehouse(spark, "audit", folder)
    load_files(wh, log, read_table(spark, folder, "landing_lines"))
    return log.closed_files().select("id", "log_time", "severity", "message", "file_name", "status", "target_table",
                                     "rows_read", "rows_loaded", "rows_rejected")


def resume_load_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earlier half of the files, stop, and start again: the result equals one uninterrupted load."""
    wh, log = new_warehouse(spark, "resume", folder)
    landing = read_table(spark, folder, "landing_lines")
    load_files(wh, log, landing, at_most=landing.select("file_name").distinct().count() // 2)
    return load_files(wh, log, landing)


def load_folder(wh: Warehouse, log: AuditLog, path: str) -> DataFrame:
    """Load a folder of CSV files; returns the table, file, line and key of every row stored in the detail tables.

    A file's time does not matter: the last line of a key is the one in the last
    file by name.
    """
    # The lines are read several times, so the text is scanned once.
    lines = written(landing_from_files(wh.spark, path), "lines")
    load_files(wh, log, lines.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz")))
    rows = None
    for table, contract in DETAIL_TABLES.items():
        day = next(c for c in ("on_date", "oper_date", "data_actual_date", "start_date") if c in contract.names)
        number = next(c for c in ("debet_account_rk", "account_rk", "currency_rk", "ledger_account") if c in contract.names)
        stored = wh.read(table).select(F.lit(table).alias("table_name"), F.col("src_file").alias("file_name"), F.col("src_line").alias("line_no"),
                                       F.col(day).alias("key_date"), F.col(number).cast("long").alias("key_id"))
        rows = stored if rows is None else rows.unionByName(stored)
    return rows


def upsert_table(wh: Warehouse, log: AuditLog, landing: DataFrame, table: str) -> DataFrame:
    """Merge the landing lines of a keyed table into its current rows."""
    with log.step(f"merge into {table}"):
        key = list(KEYED_TABLES[table].key)
        counts = wh.merge(table, latest_per_key(typed_rows(checked_lines(landing, table), KEYED_TABLES[table]), key, ORDER), key)
        log.info(f"{table}: {counts['inserted']} inserted, {counts['updated']} updated")
    return wh.read(table).drop(*LINEAGE)


def upsert_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Account lines of the landing area merged into the current account versions."""
    wh, log = new_warehouse(spark, "upsert-accounts", folder)
    return upsert_table(wh, log, read_table(spark, folder, "landing_lines"), "md_account_d")


def upsert_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance lines of the landing area merged into the current balances."""
    wh, log = new_warehouse(spark, "upsert-balances", folder)
    return upsert_table(wh, log, read_table(spark, folder, "landing_lines"), "ft_balance_f")


def split_new_existing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each key of the landing account batch marked as an insert or an update."""
    key = list(KEYED_TABLES["md_account_d"].key)
    batch = typed_rows(checked_lines(read_table(spark, folder, "landing_lines"), "md_account_d"), KEYED_TABLES["md_account_d"])
    return split_new_existing(batch, current_rows(read_table(spark, folder, "md_account_d"), key), key)


def append_postings_into(wh: Warehouse, log: AuditLog, landing: DataFrame) -> DataFrame:
    """Append the landing posting files with new ids, replacing rows of files loaded before.

    A line is rejected when its date or an account is empty or does not
    convert; an amount that is empty or does not convert stays null.
    """
    with log.step("append postings"):
        lines = checked_lines(landing.filter(F.lower(F.col("file_name")).startswith("ft_posting_f_")), POSTINGS)
        essential = F.filter(F.col("failures"), lambda x: x["column_name"].isin("oper_date", "credit_account_rk", "debet_account_rk"))
        checked = written(lines.withColumn("failures", essential).drop("text", "fields", "header"), "lines")
        store_rows(wh, POSTINGS, typed_rows(checked, DETAIL_TABLES[POSTINGS]), checked.select("file_name").distinct())
        n = checked.agg(F.count_if(F.size("failures") == 0), F.count_if(F.size("failures") > 0)).first()
        log.info(f"{POSTINGS}: {n[0]} line(s) appended, {n[1]} rejected")
    return wh.read(POSTINGS).select(
        "id", "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "src_file")


def append_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postings plus the landing posting files, every row with a unique id."""
    wh, log = new_warehouse(spark, "append", folder)
    return append_postings_into(wh, log, read_table(spark, folder, "landing_lines"))


def delete_postings_of_day(wh: Warehouse, log: AuditLog, day: str) -> DataFrame:
    """Remove every posting loaded from the extract files of `day` (yyyyMMdd)."""
    with log.step(f"delete postings of files dated {day}"):
        log.info(f"{POSTINGS}: {wh.change(POSTINGS, F.col('src_file').contains(f'_{day}_'))} row(s) deleted")
    return wh.read(POSTINGS)


def delete_postings_of_file(spark: SparkSession, folder: str) -> DataFrame:
    """Postings remaining after removing those of the 2018-02-15 extract files."""
    wh, log = new_warehouse(spark, "delete", folder)
    return delete_postings_of_day(wh, log, "20180215")
