"""Delivered reports of periods that can't be computed don't stop the comparison of the others. The files are made up for the test."""

import datetime as dt
import os

from ledgerflow.plans import form101


def test_early_period_is_only_delivered(spark, sf0001, scratch):
    for name in os.listdir(sf0001):
        if name != "landing_lines.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(scratch, name))
    text = ["from_date;to_date;chapter;ledger_account;characteristic;turn_deb_total",
            "2017-06-01;2017-06-30;А;30102;А;1.5", "2018-01-01;2018-01-31;А;99999;А;2"]
    rows = [("dm_f101_round_f_1.csv", dt.datetime(2018, 4, 1), i + 1, line.encode()) for i, line in enumerate(text)]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no int, raw binary").write.parquet(f"{scratch}/landing_lines.parquet")
    got = form101.f101_reconciliation(spark, scratch).collect()
    early = [r for r in got if r.from_date.year == 2017]
    assert len(early) == 12 and {r.status for r in early} == {"only_delivered"}
    assert {r.status for r in got if r.from_date.year == 2018} == {"only_delivered", "only_computed"}
