"""Load and mart jobs store what the reports compute, survive failures and restarts, and do nothing twice."""

import pytest
from pyspark.sql import functions as F
from ledgerflow.plans import load_jobs
from ledgerflow.plans.workspace import new_warehouse
from ledgerflow.sources.tables import read_table
from tests.compare import rows_of_spark


def rows(df):
    return sorted(rows_of_spark(df.select(*sorted(df.columns))))


def test_resumed_load_equals_one_load(spark, sf0001):
    one = {r.file_name: r for r in load_jobs.load_directory(spark, sf0001).collect()}
    assert one == {r.file_name: r for r in load_jobs.resume_load_after_stop(spark, sf0001).collect()}
    assert one["readme.txt"].status == "skipped"
    assert all(r.rows_loaded == r.rows_read - r.rows_rejected for r in one.values() if r.status == "loaded")


def test_broken_load_is_logged_and_repaired(spark, sf0001, monkeypatch):
    landing = read_table(spark, sf0001, "landing_lines")
    wh, log = new_warehouse(spark, "t-broken", sf0001)
    store = load_jobs.store_rows

    def broken(wh, table, *args):
        if table == "ft_balance_f":
            raise OSError("disk lost")
        return store(wh, table, *args)

    monkeypatch.setattr(load_jobs, "store_rows", broken)
    with pytest.raises(OSError):
        load_jobs.load_files(wh, log, landing)
    status = {r.target_table: r.status for r in log.closed_files().collect()}
    assert status["ft_balance_f"] == "failed" and status["md_account_d"] == "loaded"
    monkeypatch.setattr(load_jobs, "store_rows", store)
    assert {r.status for r in load_jobs.load_files(wh, log, landing).collect()} == {"loaded", "skipped"}


def test_loading_a_folder_twice_changes_nothing(spark, scratch):
    """The files are made up for the test."""
    for name, text in {"ft_balance_f_1.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;34;5\n2017-12-31;2;34;x\n\n31.12.2017;1;34;7",
                       "ft_posting_f_20180105_1.csv": "oper_date;credit_account_rk;debet_account_rk\n2018-01-05;1;2\n2018-01-05;1;2\n", "notes.txt": "-"}.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    wh, log = new_warehouse(spark, "t-folder")
    found = lambda: sorted((r.table_name, r.line_no, r.key_id) for r in load_jobs.load_folder(wh, log, scratch).collect())
    assert found() == found() == [("ft_balance_f", 5, 1), ("ft_posting_f", 2, 2), ("ft_posting_f", 3, 2)]
    assert {(r.file_name, r.status, r.rows_rejected) for r in log.closed_files().collect()} == {
        ("ft_balance_f_1.csv", "loaded", 2), ("ft_posting_f_20180105_1.csv", "loaded", 0), ("notes.txt", "skipped", None)}
