"""Marts built in parts equal one build, for an account that is not valid on every day. All rows are made up for the test."""

import datetime as dt

from ledgerflow.operators import marts as M
from ledgerflow.params import JANUARY, Period

D = dt.date


def test_second_part_continues_over_a_validity_gap(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 10), 1, "30102810000000000001", "А", 34, "643"),
        (D(2018, 1, 20), D(2018, 1, 31), 1, "30102810000000000001", "А", 34, "643"),
        (D(2018, 1, 1), D(2018, 1, 31), 2, "30111810000000000002", "П", 34, "643"),
    ], "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
       "char_type string, currency_rk bigint, currency_code string")
    rates = spark.createDataFrame([(D(2017, 12, 31), None, 35, 57.5)],
                                  "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double")
    balances = spark.createDataFrame([(D(2017, 12, 31), 1, 34, 1000.0)],
                                     "on_date date, account_rk bigint, currency_rk bigint, balance_out double")
    postings = spark.createDataFrame([(D(2018, 1, 5), 2, 1, 100.0, 100.0), (D(2018, 1, 25), 2, 1, 7.0, 7.0)],
                                     "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, debet_amount double")

    def build(opening, period):
        return M.build_marts(postings, accounts, rates, opening, period, opening_rate_date=JANUARY.opening_date).balance

    opening = M.opening_positions(balances, JANUARY)
    one = build(opening, JANUARY)
    first, second = Period(D(2018, 1, 1), D(2018, 1, 15)), Period(D(2018, 1, 16), D(2018, 1, 31))
    stored = build(opening, first)
    parts = stored.union(build(M.continued_positions(stored, balances, second, JANUARY), second))
    rows = sorted(map(tuple, one.collect()))
    assert sorted(map(tuple, parts.collect())) == rows
    assert {r[2] for r in rows if r[:2] == (D(2018, 1, 20), 1)} == {1100}
