"""What large jobs hold, join and shuffle, and that the results stay right."""

import datetime as dt

from pyspark.sql import types as T

from ledgerflow.operators import marts as M
from ledgerflow.operators.forecast import posting_anomaly_score
from ledgerflow.operators.statements import entries
from ledgerflow.operators.versions import legs_with_account
from ledgerflow.params import QUARTER

DAY = dt.date(2018, 1, 10)


def postings(spark):
    rows = [(DAY, 1, 2, 10.0, 10.0, "ft_posting_f_20180110_01.csv", n) for n in (1, 2, 2)]
    return spark.createDataFrame(rows, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, "
                                       "debet_amount double, src_file string, src_line int")


def accounts(spark):
    rows = [(n, dt.date(2018, 1, 1), dt.date(2050, 12, 31), f"4070281000000000000{n}", "П", 34, "643") for n in (1, 2)]
    return spark.createDataFrame(rows, "account_rk long, data_actual_date date, data_actual_end_date date, account_number string, "
                                       "char_type string, currency_rk long, currency_code string")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_anomaly_score_joins_postings_once_a_side_and_once_for_the_pair(spark):
    found = posting_anomaly_score(postings(spark), accounts(spark).filter("account_rk = 1"))
    assert optimized(found).count("Join LeftOuter") == 3
    assert {(r.pair_postings, r.no_account, r.z_debit) for r in found.collect()} == {(3, 1, 0.0)}


def test_account_versions_are_shuffled_for_the_join_itself(spark):
    legs = postings(spark).selectExpr("oper_date", "credit_account_rk as account_rk")
    found = legs_with_account(legs, accounts(spark))
    assert "Aggregate" not in optimized(found)
    assert found.count() == 3


def test_statement_entries_are_shuffled_without_decimals(spark):
    assert not [f.name for f in entries(postings(spark)).schema if isinstance(f.dataType, T.DecimalType)]


def test_single_days_are_read_from_spans(spark):
    rates = spark.createDataFrame([], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource double")
    opening = spark.createDataFrame([(1, 100)], "account_rk long, open_amt int").selectExpr("*", "cast(null as int) as open_rub")
    marts = M.build_marts(postings(spark), accounts(spark), rates, opening, QUARTER)
    assert marts.spans.count() < 6
    assert marts.balance.count() == 2 * QUARTER.n_days
    for day, balances in ((dt.date(2018, 1, 9), {(1, 100), (2, 0)}), (DAY, {(1, 130), (2, -30)}), (QUARTER.end, {(1, 130), (2, -30)})):
        of = lambda rows: {(r.account_rk, int(r.balance_out)) for r in rows.collect()}
        assert of(marts.closing(day)) == of(marts.balance.filter(marts.balance.on_date == day)) == balances
