"""The turnover and balance marts.

Both marts come from one frame of spans: runs of days on which nothing about an
account changes. What changes one is a union of three small inputs that all shuffle once, by account:

* its versions, each on the first day that it is in force,
* posting legs already totalled per (day, account) with a map-side combine,
  so a settlement account that takes a tenth of all postings arrives as one
  row per day,
* the opening balances, as a row on the day before the period.

Versions are looked up and balances summed over these rows in order, and each stands
for the days until the next. Only the balance mart needs a row for every day; turnover
and the balances of single days are read from the spans.
The rate lookup is a broadcast join of a size-checked calendar. No step sorts or
groups raw postings by account.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import days_between, lit_date, valid_on
from ledgerflow.functions.money import MONEY, RATE, amount, amount0, balance_sign, is_rub, to_rub, zero
from ledgerflow.operators.legs import daily_turnover
from ledgerflow.operators.versions import SMALL_DIMENSION_ROWS, rate_calendar, rate_lookup, versions_within
from ledgerflow.params import Period
from ledgerflow.sources.tables import bounded_broadcast

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


@dataclass
class Marts:
    """The marts of one period, plus each account's opening position.

    `spans` are the runs of days from which the others come, if known; `days` has a
    row for each of their days. `opening` holds, for every account valid in the
    period, its balance on the day before the period.
    """

    period: Period
    days: DataFrame
    turnover: DataFrame
    balance: DataFrame
    opening: DataFrame
    spans: DataFrame | None = None

    def closing(self, day: dt.date) -> DataFrame:
        """Each account's balance at the end of one day of the period."""
        if self.spans is None:
            return self.balance.filter(F.col("on_date") == lit_date(day))
        return self.spans.filter(lit_date(day).between(F.col("on_date"), F.col("until")) & F.col("v").isNotNull())


def opening_positions(balances: DataFrame, period: Period) -> DataFrame:
    """Loaded closing balances of the day before the period, per account (null as 0).

    The rouble value is left to the mart builder, which converts at the
    opening rate of each account's first version.
    """
    return balances.filter(F.col("on_date") == lit_date(period.opening_date)).select(
        "account_rk", amount0("balance_out").cast(MONEY).alias("open_amt"), F.lit(None).cast(MONEY).alias("open_rub")
    )


def continued_positions(stored_balance: DataFrame, balances: DataFrame, period: Period, base: Period) -> DataFrame:
    """Opening positions for a run that continues stored marts.

    Accounts with a stored balance before `period` continue from the last one in
    both currencies, also when no version was valid on the days between; accounts
    without one (first valid later) start from their loaded balance of `base`'s
    opening day, converted by the builder.
    """
    before = stored_balance.filter(F.col("on_date").between(lit_date(base.start), lit_date(period.opening_date)))
    prev = before.groupBy("account_rk").agg(
        F.max_by(F.col("balance_out"), F.col("on_date")).cast(MONEY).alias("open_amt"),
        F.max_by(F.col("balance_out_rub"), F.col("on_date")).cast(MONEY).alias("open_rub"))
    fresh = opening_positions(balances, base).join(prev.select("account_rk"), "account_rk", "left_anti")
    return prev.unionByName(fresh)


def build_marts(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                opening: DataFrame, period: Period, opening_rate_date=None) -> Marts:
    """Turnover and balance marts for `period`.

    postings: ft_posting_f rows (all count, repeats included).
    accounts: current account versions.
    rates: current exchange-rate rows.
    opening: (account_rk, open_amt, open_rub) positions at the day before the
        period; `open_rub` null means "convert open_amt at the opening rate".
        See `opening_positions` and `continued_positions`.
    opening_rate_date: day whose rate converts loaded opening balances;
        defaults to the day before the period.

    Rules: a leg counts when its account has a version valid that day; rouble
    amounts are each day's total times that day's rate (1 for the rouble),
    rounded half up to 8 places; the balance rolls forward by
    sign x (debit - credit), +1 for active and -1 for passive accounts, and the
    rouble balance rolls by rouble turnover without revaluation. The opening
    rouble value uses the rate, on the opening day, of the account's earliest
    version in the period.
    """
    p0, p1 = lit_date(period.start), lit_date(period.end)
    open_day = lit_date(period.opening_date)
    rate_day = opening_rate_date or period.opening_date

    no_money = lambda *names: [F.lit(None).cast(MONEY).alias(n) for n in names]
    versions = versions_within(accounts, period).select(
        "account_rk", F.col("first_day").alias("on_date"), F.lit(0).alias("after"),
        F.struct(F.struct("char_type", "currency_rk", "currency_code").alias("v"), "last_day").alias("version"),
        *no_money("debet_amount", "credit_amount"), F.lit(0).cast("long").alias("n_turn"), *no_money("open_amt", "open_rub_given"))
    no_version = F.lit(None).cast(versions.schema["version"].dataType).alias("version")
    turn = daily_turnover(postings.filter(F.col("oper_date").between(p0, p1))).select(
        "account_rk", "on_date", F.lit(1).alias("after"), no_version, "debet_amount", "credit_amount",
        F.col("n_legs").alias("n_turn"), *no_money("open_amt", "open_rub_given"))
    opn = opening.select(
        "account_rk", open_day.alias("on_date"), F.lit(0).alias("after"), no_version, *no_money("debet_amount", "credit_amount"),
        F.lit(0).cast("long").alias("n_turn"), F.col("open_amt").cast(MONEY).alias("open_amt"), F.col("open_rub").cast(MONEY).alias("open_rub_given"))

    # The opening comes first, and a version before the turnover of its first day.
    in_order = Window.partitionBy("account_rk").orderBy("on_date", "after")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = versions.unionByName(turn).unionByName(opn).repartition("account_rk").select(
        "account_rk", "on_date", "after", "debet_amount", "credit_amount", "n_turn",
        F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.first("version", ignorenulls=True).over(every).getField("v").alias("v0"),
        F.lead("on_date").over(in_order).alias("next_date"),
        F.coalesce(F.sum("open_amt").over(so_far), zero()).cast(MONEY).alias("open_total"),
        F.sum("open_rub_given").over(so_far).alias("open_rub_total"))
    d = d.withColumn("v", F.when(F.col("on_date") <= F.col("version.last_day"), F.col("version.v")))

    rates_cal = rate_lookup(rates, Period(period.opening_date, period.end)).select(
        F.col("on_date").alias("_rate_day"), F.col("currency_rk").alias("_cur"), "rate")

    def with_day_rate(rows: DataFrame) -> DataFrame:
        rate = F.when(is_rub(F.col("v.currency_code")), F.lit(1).cast(RATE)).otherwise(F.col("rate"))
        same = (F.col("v.currency_rk") == F.col("_cur")) & (F.col("on_date") == F.col("_rate_day"))
        return rows.join(rates_cal, same, "left").withColumn("day_rate", rate).drop("_rate_day", "_cur", "rate")

    sign = balance_sign(F.col("v.char_type"))
    moved = lambda x: F.when(F.col("n_turn") > 0, sign * (F.col(f"debet_amount{x}") - F.col(f"credit_amount{x}")))
    d = with_day_rate(d).withColumns({
        f"{side}_amount_rub": F.when(F.col("n_turn") > 0, to_rub(F.col(f"{side}_amount"), F.col("day_rate"))) for side in ("debet", "credit")})
    d = d.withColumns({f"run{x}": F.coalesce(F.sum(moved(x)).over(so_far), zero()) for x in ("", "_rub")})

    open_rates = bounded_broadcast(
        rate_calendar(rates, Period(rate_day, rate_day)).select(
            F.col("currency_rk").alias("_cur0"), F.col("reduced_cource").cast(RATE).alias("rate0")),
        SMALL_DIMENSION_ROWS,
    )
    d = d.join(open_rates, F.col("v0.currency_rk") == F.col("_cur0"), "left")
    rate0 = F.when(is_rub(F.col("v0.currency_code")), F.lit(1).cast(RATE)).otherwise(F.col("rate0"))
    d = (
        d.withColumn("open_rub", F.coalesce(
            F.col("open_rub_total").cast(MONEY),
            F.when(F.col("open_total") == 0, zero()).otherwise(to_rub(F.col("open_total"), rate0))))
        .withColumn("balance_out", (F.col("open_total") + F.col("run")).cast(MONEY))
        .withColumn("balance_out_rub", (F.col("open_rub") + F.col("run_rub")).cast(MONEY))
    )

    # A row stands for the days until the next one, as long as its version is in force; without one, for its own day only.
    until = F.least(F.col("version.last_day"), F.date_sub("next_date", 1))
    until = F.when(F.col("v").isNull(), F.col("on_date")).otherwise(until)
    spans = d.withColumn("until", until).filter("until >= on_date").select(
        "account_rk", "on_date", "until", "v", "v0", "n_turn", *TURNOVER_COLUMNS[2:], "open_total", "open_rub", "balance_out", "balance_out_rub")
    marts = marts_from_spans(spans, period)
    return replace(marts, days=with_day_rate(marts.days))


def stored_columns(spans: DataFrame) -> DataFrame:
    """What `marts_from_spans` needs of the spans, small enough to store."""
    mark = lambda name: F.when(F.col(name).isNotNull(), True).alias(name)
    return spans.select(*dict.fromkeys([*TURNOVER_COLUMNS, *BALANCE_COLUMNS]), "until", mark("v"), mark("v0"), "n_turn", "open_total", "open_rub")


def each_day(spans: DataFrame) -> DataFrame:
    """A row for every day of each span; turnover belongs to the first one."""
    own_day = F.col("day") == F.col("on_date")
    first_only = {c: F.when(own_day, F.col(c)) for c in TURNOVER_COLUMNS[2:]}
    days = spans.withColumn("day", F.explode(days_between(F.col("on_date"), F.col("until"))))
    days = days.withColumns({**first_only, "n_turn": F.when(own_day, F.col("n_turn")).otherwise(0)})
    return days.withColumn("on_date", F.col("day")).drop("day", "until")


def marts_from_spans(d: DataFrame, period: Period) -> Marts:
    """The marts of `period` from the spans that `build_marts` finds."""
    p0, p1 = lit_date(period.start), lit_date(period.end)
    open_day = lit_date(period.opening_date)
    in_period = F.col("on_date").between(p0, p1) & F.col("v").isNotNull()
    turnover = d.filter(in_period & (F.col("n_turn") > 0)).select(*TURNOVER_COLUMNS)
    balance = each_day(d.filter(in_period)).select(*BALANCE_COLUMNS)
    opening_out = d.filter((F.col("on_date") == open_day) & F.col("v0").isNotNull()).select(
        "account_rk", F.col("open_total").alias("balance_out"), F.col("open_rub").alias("balance_out_rub"))
    return Marts(period=period, days=each_day(d), turnover=turnover, balance=balance, opening=opening_out, spans=d)


def opening_balance_seed(balances: DataFrame, currencies: DataFrame, rates: DataFrame, on_date) -> DataFrame:
    """Loaded balances of one day as the seed of the balance mart, with rouble values.

    Rouble when the row's currency has a directory entry coded as the
    rouble; otherwise balance x the rate covering the day, rounded to 8
    places; null when the currency is missing or has no rate that day.
    Balances are kept whether or not their account exists.
    """
    day = lit_date(on_date)
    rub_keys = bounded_broadcast(
        currencies.filter(is_rub(F.col("currency_code"))).select(F.col("currency_rk").alias("_rub_rk")).distinct()
        .withColumn("_is_rub", F.lit(True)),
        SMALL_DIMENSION_ROWS,
    )
    r = rates.filter(valid_on(F.col("data_actual_date"), F.col("data_actual_end_date"), day))
    r = bounded_broadcast(
        r.groupBy(F.col("currency_rk").alias("_rate_rk"))
        .agg(F.max_by(F.col("reduced_cource"), F.col("data_actual_date")).cast(RATE).alias("_rate")),
        SMALL_DIMENSION_ROWS,
    )
    b = balances.filter(F.col("on_date") == day)
    out = (
        b.join(rub_keys, F.col("currency_rk") == F.col("_rub_rk"), "left")
        .join(r, F.col("currency_rk") == F.col("_rate_rk"), "left")
    )
    bal = amount("balance_out")
    rub = F.when(F.col("_is_rub").isNotNull(), bal.cast(MONEY)).otherwise(to_rub(bal, F.col("_rate")))
    return out.select(
        "on_date", "account_rk", "currency_rk",
        bal.cast(MONEY).alias("balance_out"), rub.alias("balance_out_rub"),
    )
