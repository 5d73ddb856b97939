"""Date-versioned dimensions: accounts, currencies, rates and the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import days_between, lit_date, overlaps, valid_on
from ledgerflow.functions.money import RATE, balance_sign, is_rub
from ledgerflow.functions.text import ledger_code, ledger_prefix
from ledgerflow.params import Period
from ledgerflow.session import written
from ledgerflow.sources.tables import bounded_broadcast

ACCOUNT_ATTRS = ("data_actual_date", "account_number", "char_type", "currency_rk", "currency_code")

# Chart-of-accounts and rate tables are fixed-size directories; anything
# beyond this many rows is joined by shuffle instead of broadcast.
SMALL_DIMENSION_ROWS = 200_000
# Account versions grow with the bank; broadcast them only up to this size
# (about 50 MB), otherwise shuffle and let AQE split hot partitions.
ACCOUNT_BROADCAST_ROWS = 500_000


def effective_versions(versions: DataFrame, entity: str = "account_rk",
                       start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """Versions with `eff_start` and `eff_end`, the days on which each is in force.

    A day covered by several versions of one entity belongs to the one that
    started last, so joins on these intervals never double a row. A version that
    another one interrupts comes back as one row before and one after it. An end
    without a date stays null. The versions of one entity are few.
    """
    far = F.lit("9999-12-30").cast("date")
    until = lambda v: F.coalesce(v[end], far)
    own = versions.groupBy(entity).agg(F.collect_list(F.struct(start, *[c for c in versions.columns if c != start])).alias("_all"))
    cuts = F.array_sort(F.array_distinct(F.concat(
        F.transform("_all", lambda v: v[start]), F.transform("_all", lambda v: F.date_add(until(v), 1)))))
    parts = own.select("_all", F.explode(F.arrays_zip(cuts.alias("a"), F.slice(cuts, 2, F.size(cuts)).alias("b"))).alias("_p"))
    covering = F.filter("_all", lambda v: (v[start] <= F.col("_p.a")) & (until(v) >= F.col("_p.a")))
    last = F.date_sub("_p.b", 1)
    parts = parts.select(F.array_max(covering).alias("_v"), F.col("_p.a").alias("eff_start"), F.when(last < far, last).alias("eff_end"))
    return parts.filter("_v is not null").select(*[F.col(f"_v.{c}") for c in versions.columns], "eff_start", "eff_end")


def accounts_valid_on(accounts: DataFrame, on_date) -> DataFrame:
    """The version of each account valid on `on_date`; closed and future accounts are absent."""
    d = lit_date(on_date)
    return accounts.filter(valid_on(F.col("data_actual_date"), F.col("data_actual_end_date"), d)).select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number",
        "char_type", "currency_rk", "currency_code",
    )


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Ledger account, rouble flag and balance sign of every account version."""
    return accounts.select(
        "account_rk",
        "data_actual_date",
        ledger_prefix(F.col("account_number")).alias("ledger_account"),
        is_rub(F.col("currency_code")).alias("is_rub"),
        balance_sign(F.col("char_type")).cast("int").alias("sign"),
    )


def versions_within(accounts: DataFrame, period: Period) -> DataFrame:
    """Account versions in force in `period`, with the first and last day of it on which each is."""
    p0, p1 = lit_date(period.start), lit_date(period.end)
    v = effective_versions(accounts).filter(overlaps(F.col("eff_start"), F.col("eff_end"), p0, p1))
    return v.select("account_rk", F.greatest(F.col("eff_start"), p0).alias("first_day"),
                    F.least(F.coalesce(F.col("eff_end"), p1), p1).alias("last_day"), *ACCOUNT_ATTRS)


def account_day_calendar(accounts: DataFrame, period: Period) -> DataFrame:
    """One row per account and day of `period` on which it has a valid version."""
    return versions_within(accounts, period).select(
        F.explode(days_between(F.col("first_day"), F.col("last_day"))).alias("on_date"), "account_rk", *ACCOUNT_ATTRS)


def latest_version_in(accounts: DataFrame, period: Period) -> DataFrame:
    """Per account with a version overlapping the period, its latest such version."""
    p0, p1 = lit_date(period.start), lit_date(period.end)
    v = accounts.filter(overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), p0, p1))
    latest = F.max_by(F.struct(*ACCOUNT_ATTRS), F.col("data_actual_date"))
    return v.groupBy("account_rk").agg(latest.alias("v")).select("account_rk", "v.*")


def chapters_on(ledger: DataFrame, day) -> DataFrame:
    """Ledger rows valid on `day`, one per ledger account (latest start wins), keyed by the 5-digit code."""
    d = lit_date(day)
    cur = ledger.filter(valid_on(F.col("start_date"), F.col("end_date"), d))
    row = F.max_by(
        F.struct("chapter", "ledger_account_name", "section_number", "ledger1_account", "characteristic"),
        F.col("start_date"),
    )
    return (
        cur.groupBy(ledger_code(F.col("ledger_account")).alias("ledger_account"))
        .agg(row.alias("l"))
        .select("ledger_account", "l.*")
    )


def account_ledger_map(accounts: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Each account in the period with its ledger account, type, chapter and ledger name."""
    acc = latest_version_in(accounts, period).select(
        "account_rk",
        ledger_prefix(F.col("account_number")).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
    )
    ch = bounded_broadcast(chapters_on(ledger, period.end).select("ledger_account", "chapter", "ledger_account_name"),
                           SMALL_DIMENSION_ROWS)
    return acc.join(ch, "ledger_account", "left").select(
        "account_rk", "ledger_account", "characteristic", "chapter", "ledger_account_name"
    )


def rate_calendar(rates: DataFrame, period: Period) -> DataFrame:
    """The rate in force per currency and day of `period`: (on_date, currency_rk, reduced_cource, rate_date).

    Days no rate row covers are absent. Where two rows cover a day, the one
    that started later is in force.
    """
    p0, p1 = lit_date(period.start), lit_date(period.end)
    r = rates.filter(overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), p0, p1))
    first = F.greatest(F.col("data_actual_date"), p0)
    last = F.least(F.coalesce(F.col("data_actual_end_date"), p1), p1)
    days = r.select(
        F.explode(days_between(first, last)).alias("on_date"),
        "currency_rk", "reduced_cource", F.col("data_actual_date").alias("rate_date"),
    )
    pick = F.max_by(F.struct("reduced_cource", "rate_date"), F.col("rate_date"))
    return days.groupBy("on_date", "currency_rk").agg(pick.alias("r")).select(
        "on_date", "currency_rk", "r.reduced_cource", "r.rate_date"
    )


def rate_lookup(rates: DataFrame, period: Period) -> DataFrame:
    """Rate calendar as an exact decimal `rate` column, broadcast when its size allows."""
    cal = rate_calendar(rates, period).select("on_date", "currency_rk", F.col("reduced_cource").cast(RATE).alias("rate"))
    return bounded_broadcast(cal, SMALL_DIMENSION_ROWS)


def legs_with_account(legs: DataFrame, accounts: DataFrame, date_col: str = "oper_date") -> DataFrame:
    """Legs joined to the account version valid on their date; legs without one are dropped.

    An equi-join on account_rk with the interval as a residual condition. The
    account table is broadcast when it is small enough; otherwise the join
    shuffles and AQE splits the partition of a hot account. It does so only
    where both sides are shuffled for the join, so the versions are stored first.
    """
    v = written(effective_versions(accounts).select(
        F.col("account_rk").alias("_acc"), "data_actual_date", "eff_start", "eff_end",
        "account_number", "char_type", "currency_rk", "currency_code",
    ), "versions")
    v = bounded_broadcast(v, ACCOUNT_BROADCAST_ROWS)
    cond = (F.col("account_rk") == F.col("_acc")) & valid_on(
        F.col("eff_start"), F.col("eff_end"), F.col(date_col)
    )
    return legs.join(v, cond, "inner").drop("_acc", "eff_start", "eff_end")
