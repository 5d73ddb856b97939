"""Forward-looking and review reports: month-end balance forecasts and posting anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import valid_on
from ledgerflow.functions.money import MONEY
from ledgerflow.functions.text import posting_file_date
from ledgerflow.operators.legs import money_legs
from ledgerflow.operators.versions import ACCOUNT_BROADCAST_ROWS, effective_versions
from ledgerflow.session import written
from ledgerflow.sources.tables import bounded_broadcast


def forecast_month_end(balance_mart: DataFrame) -> DataFrame:
    """Each account's balance projected to the next month end after its last mart day.

    The last balance moves on by the trend of the whole history, the slope of the
    least-squares line through all daily balances; an account with one day has none.
    """
    day = F.datediff("on_date", F.lit("2018-01-01").cast("date")).cast("double")
    last = F.max_by(F.struct("on_date", "balance_out", "balance_out_rub"), "on_date")
    s = balance_mart.groupBy("account_rk").agg(
        F.count("*").cast("int").alias("n_days"), last.alias("last"),
        F.coalesce(F.regr_slope(F.col("balance_out").cast("double"), day), F.lit(0.0)).alias("trend_per_day"),
        F.coalesce(F.regr_slope(F.col("balance_out_rub").cast("double"), day), F.lit(0.0)).alias("trend_per_day_rub"))
    target = F.last_day(F.date_add("last.on_date", 1))
    horizon = F.datediff(target, "last.on_date")
    ahead = lambda value, trend: F.round(F.col(value).cast("double") + F.col(trend) * horizon, 2).cast(MONEY)
    return s.select(
        "account_rk", F.col("last.on_date").alias("last_date"), F.col("last.balance_out").alias("last_balance"),
        target.alias("forecast_date"), "n_days", "trend_per_day",
        ahead("last.balance_out", "trend_per_day").alias("forecast_balance"),
        ahead("last.balance_out_rub", "trend_per_day_rub").alias("forecast_balance_rub"))


def posting_anomaly_score(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score every posting row by how unusual it is for its accounts, its amounts and its timing.

    Components, each a plain number so reviewers can see why a row scores high:
    * z_debit, z_credit: the amount's log-size against the account's own
      legs (mean and deviation from sums per account, a map-side combine);
    * pair_postings: how often this debit/credit pair occurs (rare pairs stand out);
    * lag_days: days between the posting date and its file's date;
    * no_account: a leg whose account has no version valid on the date.
    score = max(|z|) + 2 / pair_postings + lag_days / 10 + 2 * no_account.
    """
    legs = money_legs(postings)
    lx = F.log1p(F.abs((F.col("debet") + F.col("credit")).cast("double")))
    stats = legs.groupBy("account_rk").agg(F.avg(lx).alias("mu"), F.stddev_samp(lx).alias("sd"))
    spans = effective_versions(accounts).groupBy("account_rk").agg(F.collect_list(F.struct("eff_start", "eff_end")).alias("spans"))
    # All that is known of an account meets a posting in one join a side. It is stored, so that a hot account's postings can be split.
    known = bounded_broadcast(written(stats.join(spans, "account_rk", "left"), "accounts"), ACCOUNT_BROADCAST_ROWS)
    pairs = postings.groupBy("debet_account_rk", "credit_account_rk").agg(F.count(F.lit(1)).alias("pair_postings"))

    def scored(rows: DataFrame, side: str) -> DataFrame:
        """`rows` with the z-score of one side's amount, and whether its account has a version valid on the date."""
        x = F.log1p(F.abs(F.coalesce(F.col(f"{side}_amount"), F.lit(0.0))))
        z = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(0.0)).otherwise((x - F.col("mu")) / F.col("sd"))
        valid = F.exists("spans", lambda v: valid_on(v["eff_start"], v["eff_end"], F.col("oper_date")))
        return rows.join(known.withColumnRenamed("account_rk", f"{side}_account_rk"), f"{side}_account_rk", "left").select(
            *rows.columns, z.alias(f"z_{side}"), F.coalesce(valid, F.lit(False)).alias(f"{side}_ok"))

    p = postings.select("src_file", "src_line", "oper_date", "debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount")
    p = scored(scored(p.join(pairs, ["debet_account_rk", "credit_account_rk"], "left"), "debet"), "credit")

    lag = F.coalesce(F.greatest(F.datediff(posting_file_date(F.col("src_file")), F.col("oper_date")), F.lit(0)), F.lit(0))
    zd, zc = F.col("z_debet"), F.col("z_credit")
    no_acc = (~(F.col("debet_ok") & F.col("credit_ok"))).cast("int")
    score = F.greatest(F.abs(zd), F.abs(zc)) + F.lit(2.0) / F.col("pair_postings") + lag / F.lit(10.0) + F.lit(2.0) * no_acc
    return p.select(
        "src_file", "src_line", "oper_date", "debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount",
        F.round(zd, 4).alias("z_debit"), F.round(zc, 4).alias("z_credit"), "pair_postings",
        lag.cast("int").alias("lag_days"), no_acc.alias("no_account"), F.round(score, 4).alias("score"))
