"""Estimates stay within their error bounds against exact answers."""

from pyspark.sql import functions as F

from ledgerflow.operators import analysis as A
from ledgerflow.params import QUARTER
from ledgerflow.plans import reports


def test_distinct_counterparties_within_5_percent(spark, sf001):
    est = {r.account_rk: r.n_counterparties_est for r in reports.approx_distinct_counterparties(spark, sf001).collect()}
    exact = {r.account_rk: r.n_counterparties for r in reports.account_activity_summary(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_active_within_5_percent(spark, sf001):
    p = spark.read.parquet(f"{sf001}/ft_posting_f.parquet")
    exact = {r.oper_date: r.n for r in p.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("a"))
             .groupBy("oper_date").agg(F.count_distinct("a").alias("n")).collect()}
    est = {r.oper_date: r.n_accounts_est for r in reports.approx_daily_active_accounts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_ranks(spark, sf001):
    p = spark.read.parquet(f"{sf001}/ft_posting_f.parquet").filter(
        F.col("oper_date").between("2018-01-01", "2018-03-31") & F.col("debet_amount").isNotNull())
    by_month = {}
    for r in p.select(F.trunc("oper_date", "month").alias("m"), "debet_amount").collect():
        by_month.setdefault(r.m, []).append(r.debet_amount)
    for r in reports.approx_amount_quantiles(spark, sf001).collect():
        vals = sorted(by_month[r.month])
        n = len(vals)
        assert r.amount in vals
        lo = vals.index(r.amount) + 1
        hi = n - vals[::-1].index(r.amount)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_few_counterparties_are_counted_exactly(spark):
    """Small sets are kept as they are: account n posts with n others, n up to 150."""
    postings = spark.range(1, 151).selectExpr(
        "date'2018-01-05' oper_date", "id debet_account_rk", "explode(sequence(id * 100000, id * 100000 + id - 1)) credit_account_rk")
    found = A.approx_distinct_counterparties(postings, QUARTER).filter("account_rk <= 150").collect()
    assert {r.account_rk: r.n_counterparties_est for r in found} == {n: float(n) for n in range(1, 151)}
