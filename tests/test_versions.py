"""Versions of accounts that overlap, and what is read again after a new delivery."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.forecast import forecast_month_end
from ledgerflow.operators.versions import account_day_calendar, legs_with_account
from ledgerflow.params import JANUARY
from ledgerflow.sources.landing import file_info
from ledgerflow.sources.tables import bounded_broadcast

ACCOUNTS = ("account_rk long, data_actual_date date, data_actual_end_date date, account_number string, char_type string, "
            "currency_rk long, currency_code string")


def accounts(spark):
    day = lambda d: dt.date(2018, 1, d)
    return spark.createDataFrame([
        (1, day(1), day(31), "long", "А", 34, "643"), (1, day(10), day(12), "short", "А", 34, "643"),
        (2, day(5), None, "open", "П", 34, "643")], ACCOUNTS)


def test_every_day_of_an_interrupted_version_stays(spark):
    rows = account_day_calendar(accounts(spark), JANUARY).filter("account_rk = 1").collect()
    assert len(rows) == 31
    assert {r.on_date.day for r in rows if r.account_number == "short"} == {10, 11, 12}


def test_legs_after_an_interruption_keep_their_account(spark):
    legs = spark.createDataFrame([(1, dt.date(2018, 1, d)) for d in (9, 11, 13)], "account_rk long, oper_date date")
    rows = legs_with_account(legs, accounts(spark)).orderBy("oper_date").collect()
    assert [r.account_number for r in rows] == ["long", "short", "long"]


def test_a_file_that_arrives_later_is_seen(spark, scratch):
    line = lambda name: spark.createDataFrame([(name, dt.datetime(2018, 1, 1), 1, bytearray(b"a;b"))],
                                              "file_name string, arrived_at timestamp, line_no int, raw binary")
    path = f"{scratch}/lines"
    for n in (1, 2):
        line(f"ft_posting_f_{n}.csv").write.mode("append").parquet(path)
        assert file_info(spark.read.parquet(path)).count() == n


def test_broadcast_check_caches_nothing(spark):
    df = spark.range(5)
    bounded_broadcast(df, 10)
    assert not df.is_cached


def test_forecast_reaches_the_next_month_end(spark):
    mart = spark.createDataFrame([(1, dt.date(2018, 2, d), 10.0 * d) for d in (8, 9, 10)] + [(2, dt.date(2018, 1, 31), 5.0)],
                                 "account_rk long, on_date date, balance double").select(
        "account_rk", "on_date", F.col("balance").alias("balance_out"), F.col("balance").alias("balance_out_rub"))
    rows = {r.account_rk: r for r in forecast_month_end(mart).collect()}
    assert (rows[1].forecast_date, float(rows[1].forecast_balance)) == (dt.date(2018, 2, 28), 280.0)
    assert (rows[2].forecast_date, float(rows[2].forecast_balance)) == (dt.date(2018, 2, 28), 5.0)
