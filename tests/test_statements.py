"""Statements agree with the marts, also when one account takes most postings and is cut into many pieces."""

from pyspark.sql import functions as F

from ledgerflow.operators import statements
from ledgerflow.plans import form101, marts


def test_last_balance_of_each_day_is_the_marts(spark, sf001, monkeypatch):
    monkeypatch.setattr(statements, "PIECE_LINES", 7)
    rows = marts.account_statements(spark, sf001).cache()
    quarter = marts.quarter_marts(spark, sf001)
    last = rows.groupBy("on_date", "account_rk").agg(F.max_by("balance_after", "entry_no").alias("balance_out"))
    turned = quarter.turnover.select("on_date", "account_rk")
    want = quarter.balance.drop("balance_out_rub").join(turned, ["on_date", "account_rk"], "left_semi").select(last.columns)
    assert last.exceptAll(want).isEmpty() and want.exceptAll(last).isEmpty()
    numbers = rows.groupBy("account_rk").agg(F.count("*").alias("n"), F.countDistinct("entry_no").alias("d"), F.max("entry_no").alias("m"))
    assert numbers.filter("n <> d or n <> m").isEmpty()


def test_days_of_a_month_add_up_to_its_report(spark, sf001):
    measures = ["turn_deb_rub", "turn_deb_val", "turn_deb_total", "turn_cre_rub", "turn_cre_val", "turn_cre_total"]
    totals = lambda df, month: {tuple(r) for r in df.groupBy(month.alias("m"), "chapter", "ledger_account").agg(*[F.sum(m) for m in measures]).collect()
                                if any(r[3:])}
    days = totals(form101.turnover_by_ledger_day(spark, sf001), F.trunc("on_date", "month"))
    assert days and days == totals(form101.f101_by_month(spark, sf001), F.col("from_date"))
