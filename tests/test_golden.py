"""A five-account ledger for January 2018, worked by hand.

All rows are made up for the test. Account 9 has a balance but no account;
account 5 has no opening balance; account 3 changes rate on 2018-01-10; two
identical postings both count; one posting lies outside the period.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import form101 as F101
from ledgerflow.operators import marts as M
from ledgerflow.params import JANUARY

D = dt.date
TS = dt.datetime(2018, 1, 1)
A, P = "А", "П"


@pytest.fixture(scope="module")
def ledger(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 31), 1, "30102810000000000001", A, 34, "643"),
        (D(2018, 1, 1), D(2018, 1, 31), 2, "30111810000000000002", P, 34, "810"),
        (D(2018, 1, 1), D(2018, 1, 31), 3, "30110840000000000003", A, 35, "840"),
        (D(2018, 1, 1), D(2018, 1, 31), 4, "30110810000000000004", A, 34, "643"),
        (D(2018, 1, 1), D(2018, 1, 31), 5, "30111978000000000005", P, 44, "978"),
    ], "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
       "char_type string, currency_rk bigint, currency_code string")
    rates = spark.createDataFrame([
        (D(2017, 12, 31), D(2018, 1, 9), 35, 57.5, "840"),
        (D(2018, 1, 10), None, 35, 60.0, "840"),
        (D(2018, 1, 1), D(2018, 1, 31), 44, 70.0, "978"),
    ], "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string")
    balances = spark.createDataFrame([
        (D(2017, 12, 31), 1, 34, 1000.0), (D(2017, 12, 31), 2, 34, 500.0), (D(2017, 12, 31), 3, 35, 10.0),
        (D(2017, 12, 31), 4, 34, 70.0), (D(2017, 12, 31), 9, 34, 999.0),
    ], "on_date date, account_rk bigint, currency_rk bigint, balance_out double")
    postings = spark.createDataFrame([
        (D(2018, 1, 9), 2, 1, 100.0, 100.0, "f", 2),
        (D(2018, 1, 9), 2, 1, 100.0, 100.0, "f", 3),
        (D(2018, 1, 9), 1, 3, 115.0, 2.0, "f", 4),
        (D(2018, 1, 10), 3, 2, 1.0, 60.0, "f", 5),
        (D(2018, 1, 31), 5, 1, 3.0, 210.0, "f", 6),
        (D(2018, 2, 1), 2, 1, 7.0, 7.0, "f", 7),
    ], "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, "
       "debet_amount double, src_file string, src_line int")
    chart = spark.createDataFrame([
        (A, 30102, "x", 1, 301, A, D(2008, 1, 1), None),
        (A, 30110, "y", 1, 301, A, D(2008, 1, 1), None),
        (A, 30111, "z", 1, 301, P, D(2008, 1, 1), None),
    ], "chapter string, ledger_account int, ledger_account_name string, section_number int, "
       "ledger1_account int, characteristic string, start_date date, end_date date")
    marts = M.build_marts(postings, accounts, rates, M.opening_positions(balances, JANUARY), JANUARY)
    return marts, accounts, chart


def as_dict(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_turnover(ledger):
    t = as_dict(ledger[0].turnover.collect(), ["on_date", "account_rk"])
    want = {
        (D(2018, 1, 9), 1): (115, 115, 200, 200), (D(2018, 1, 9), 2): (200, 200, 0, 0),
        (D(2018, 1, 9), 3): (0, 0, 2, 115), (D(2018, 1, 10), 2): (0, 0, 60, 60),
        (D(2018, 1, 10), 3): (1, 60, 0, 0), (D(2018, 1, 31), 1): (0, 0, 210, 210),
        (D(2018, 1, 31), 5): (3, 210, 0, 0),
    }
    assert set(t) == set(want)
    for k, (c, cr, d, dr) in want.items():
        r = t[k]
        assert (r.credit_amount, r.credit_amount_rub, r.debet_amount, r.debet_amount_rub) == tuple(map(Decimal, (c, cr, d, dr)))


def test_closing_balances(ledger):
    b = as_dict(ledger[0].balance.filter("on_date = date'2018-01-31'").collect(), ["account_rk"])
    want = {1: (1295, 1295), 2: (640, 640), 3: (11, 630), 4: (70, 70), 5: (3, 210)}
    assert {k[0] for k in b} == set(want)
    for acc, (v, rub) in want.items():
        assert (b[(acc,)].balance_out, b[(acc,)].balance_out_rub) == (Decimal(v), Decimal(rub))


def test_every_valid_day_has_a_balance(ledger):
    assert ledger[0].balance.count() == 5 * 31


def test_form101(ledger):
    marts, accounts, chart = ledger
    rows = as_dict(F101.f101_report(marts, accounts, chart, [JANUARY]).collect(), ["ledger_account"])
    want = {
        "30102": ((1000, 0), (410, 0), (115, 0), (1295, 0)),
        "30110": ((70, 575), (0, 115), (0, 60), (70, 630)),
        "30111": ((500, 0), (60, 0), (200, 210), (640, 210)),
    }
    assert set(k[0] for k in rows) == set(want)
    for la, parts in want.items():
        r = rows[(la,)]
        for name, (rub, val) in zip(("balance_in", "turn_deb", "turn_cre", "balance_out"), parts):
            assert r[f"{name}_rub"] == Decimal(rub)
            assert r[f"{name}_val"] == Decimal(val)
            assert r[f"{name}_total"] == Decimal(rub + val)
    assert sum(r.turn_deb_total for r in rows.values()) == sum(r.turn_cre_total for r in rows.values()) == 585
