"""Reports over the marts and postings: positions, averages, rankings, flows and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lit_date, month_start
from ledgerflow.functions.money import ACTIVE, MONEY, PASSIVE, amount0, is_rub, to_rub
from ledgerflow.functions.text import branch_of, posting_file_date
from ledgerflow.operators.marts import Marts
from ledgerflow.params import Period


def _mart_days(marts: Marts) -> DataFrame:
    """Balance-mart rows with the version in force and that day's rate."""
    p0, p1 = lit_date(marts.period.start), lit_date(marts.period.end)
    return marts.days.filter(F.col("on_date").between(p0, p1) & F.col("v").isNotNull())


def revalued_balances(marts: Marts) -> DataFrame:
    """Foreign-currency balances revalued at each day's rate, against the rolled-forward rouble balance."""
    d = _mart_days(marts).filter(~is_rub(F.col("v.currency_code")))
    revalued = to_rub(F.col("balance_out"), F.col("day_rate"))
    return d.select(
        "on_date", "account_rk", "balance_out",
        F.col("balance_out_rub").alias("book_rub"),
        revalued.alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast(MONEY).alias("revaluation"),
    )


def average_daily_balance(balance_mart: DataFrame) -> DataFrame:
    """Average balance per account and month over the days it has mart rows."""
    g = balance_mart.groupBy(month_start(F.col("on_date")).alias("month"), "account_rk").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum("balance_out").alias("s"), F.sum("balance_out_rub").alias("s_rub"),
    )
    return g.select(
        "month", "account_rk", "n_days",
        F.round(F.col("s") / F.col("n_days"), 8).cast(MONEY).alias("avg_balance"),
        F.round(F.col("s_rub") / F.col("n_days"), 8).cast(MONEY).alias("avg_balance_rub"),
    )


def dormant_accounts(calendar: DataFrame, turnover_mart: DataFrame) -> DataFrame:
    """Accounts valid in the period with no counted posting, and their number of valid days."""
    active = turnover_mart.select("account_rk").distinct()
    valid = calendar.groupBy("account_rk").agg(F.count(F.lit(1)).cast("int").alias("days_valid"))
    return valid.join(active, "account_rk", "left_anti")


def negative_balance_days(balance_mart: DataFrame) -> DataFrame:
    """Accounts whose balance goes below zero: first such day, number of such days, lowest balance."""
    neg = F.col("balance_out") < 0
    g = balance_mart.groupBy("account_rk").agg(
        F.min(F.when(neg, F.col("on_date"))).alias("first_negative_date"),
        F.count(F.when(neg, F.lit(1))).cast("int").alias("n_negative_days"),
        F.min("balance_out").alias("min_balance_out"),
    )
    return g.filter(F.col("n_negative_days") > 0)


def currency_position(marts: Marts) -> DataFrame:
    """Net open position per currency and day: active minus passive balances, in currency and roubles."""
    d = _mart_days(marts)
    ct = F.col("v.char_type")
    g = d.groupBy("on_date", F.col("v.currency_rk").alias("currency_rk")).agg(
        F.sum(F.when(ct == ACTIVE, F.col("balance_out"))).alias("a"),
        F.sum(F.when(ct == PASSIVE, F.col("balance_out"))).alias("p"),
        F.max("day_rate").alias("rate"),
        F.count(F.lit(1)).alias("n_accounts"),
    )
    net = (F.coalesce(F.col("a"), F.lit(0)) - F.coalesce(F.col("p"), F.lit(0))).cast(MONEY)
    return g.select(
        "on_date", "currency_rk", net.alias("net_position"),
        to_rub(net, F.col("rate")).alias("net_position_rub"), "n_accounts",
    )


def top_accounts_by_turnover(turnover_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest rouble turnover per month (ties by account_rk).

    `row_number() <= k` lets Spark keep only each partition's top k before the
    shuffle by month, so a month never sorts all of its accounts in one task.
    """
    per = turnover_mart.groupBy(month_start(F.col("on_date")).alias("month"), "account_rk").agg(
        F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast(MONEY).alias("turnover_rub"))
    w = Window.partitionBy("month").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return (
        per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "account_rk", "turnover_rub")
    )


def counterparty_flows(postings: DataFrame, period: Period) -> DataFrame:
    """Monthly flows per directed (debit account, credit account) pair."""
    p = postings.filter(F.col("oper_date").between(lit_date(period.start), lit_date(period.end)))
    return p.groupBy(month_start(F.col("oper_date")).alias("month"), "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum(amount0("debet_amount")).cast(MONEY).alias("debet_total"),
        F.sum(amount0("credit_amount")).cast(MONEY).alias("credit_total"),
    )


def _sides(postings: DataFrame) -> DataFrame:
    """Each posting seen from both accounts: (account_rk, other_rk, is_debit, oper_date)."""
    return postings.select(
        "oper_date",
        F.inline(F.array(
            F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other_rk"),
                     F.lit(1).alias("is_debit")),
            F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other_rk"),
                     F.lit(0).alias("is_debit")),
        )),
    )


def account_activity_summary(postings: DataFrame, period: Period) -> DataFrame:
    """Per account: debit and credit leg counts, first and last date, distinct counterparties."""
    p = postings.filter(F.col("oper_date").between(lit_date(period.start), lit_date(period.end)))
    s = _sides(p)
    return s.groupBy("account_rk").agg(
        F.sum("is_debit").cast("long").alias("n_debit"),
        F.sum(1 - F.col("is_debit")).cast("long").alias("n_credit"),
        F.min("oper_date").alias("first_date"), F.max("oper_date").alias("last_date"),
        F.count_distinct("other_rk").alias("n_counterparties"),
    )


def approx_distinct_counterparties(postings: DataFrame, period: Period, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct counterparties per account, from sketches of up to 2^`precision` registers.

    A sketch grows with what it counts, so the many accounts with few counterparties take little memory.
    """
    p = postings.filter(F.col("oper_date").between(lit_date(period.start), lit_date(period.end)))
    return _sides(p).groupBy("account_rk").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("other_rk", precision)).cast("double").alias("n_counterparties_est"))


def approx_daily_active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts on either side per posting date."""
    return _sides(postings).groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).cast("double").alias("n_accounts_est"))


def approx_amount_quantiles(postings: DataFrame, period: Period, qs=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of debit amounts per month (rank error about n / accuracy)."""
    p = postings.filter(F.col("oper_date").between(lit_date(period.start), lit_date(period.end))
                        & F.col("debet_amount").isNotNull())
    g = p.groupBy(month_start(F.col("oper_date")).alias("month")).agg(
        F.percentile_approx("debet_amount", list(qs), accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("amount"))
    return g.select("month", F.inline(pairs)).select("month", F.col("q").cast("double"), F.col("amount").cast("double"))


def branch_daily_volume(postings: DataFrame) -> DataFrame:
    """Postings per sending branch and posting date, with the number delivered late."""
    late = F.col("oper_date") < posting_file_date(F.col("src_file"))
    return postings.groupBy(branch_of(F.col("src_file")).alias("branch"), "oper_date").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.sum(amount0("debet_amount")).cast(MONEY).alias("debet_total"),
    )


def late_postings_report(postings: DataFrame) -> DataFrame:
    """Per posting file: rows, back-dated rows, the earliest date and how far back it reaches."""
    fd = posting_file_date(F.col("src_file"))
    g = postings.groupBy("src_file").agg(
        F.first(fd).alias("file_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("oper_date") < fd, F.lit(1))).alias("n_late"),
        F.min("oper_date").alias("earliest_oper_date"),
    )
    lag = F.when(F.col("earliest_oper_date") < F.col("file_date"),
                 F.datediff(F.col("file_date"), F.col("earliest_oper_date"))).otherwise(F.lit(0))
    return g.select("src_file", "file_date", "n_rows", "n_late", "earliest_oper_date", lag.cast("int").alias("max_lag_days"))


def daily_double_entry_check(turnover_mart: DataFrame) -> DataFrame:
    """Per day, total rouble debits against credits."""
    g = turnover_mart.groupBy("on_date").agg(
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_rub"),
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_rub"),
        F.count(F.lit(1)).alias("n_accounts"),
    )
    return g.select("on_date", "debet_rub", "credit_rub",
                    (F.col("debet_rub") - F.col("credit_rub")).cast(MONEY).alias("difference"), "n_accounts")
