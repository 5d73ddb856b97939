"""Form 101: the trial balance by chapter, ledger account and account type.

For each period every account in scope contributes its opening and closing
rouble balance and its rouble debit and credit turnover. Accounts are
classified once per period, by their latest version overlapping it; the
chapter comes from the chart of accounts valid on the period's last day.
Measures split into rouble accounts (_rub), foreign-currency accounts (_val)
and their sum (_total).

All periods of a run are handled in one plan: each input is tagged with its
period, unioned, and reduced per (period, account) in a single shuffle with a
map-side partial aggregate, so the cost does not grow with one job per month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import F101_MEASURES
from ledgerflow.functions.dates import lit_date
from ledgerflow.functions.money import MONEY, is_rub, zero
from ledgerflow.functions.text import ledger_prefix
from ledgerflow.operators.marts import Marts
from ledgerflow.operators.versions import SMALL_DIMENSION_ROWS, chapters_on, latest_version_in
from ledgerflow.params import Period
from ledgerflow.sources.tables import bounded_broadcast

KEY_COLUMNS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
F101_COLUMNS = KEY_COLUMNS + list(F101_MEASURES)
_PARTS = ("bin", "tdeb", "tcre", "bout")


def _tag(df: DataFrame, p: Period) -> DataFrame:
    return df.select(lit_date(p.start).alias("from_date"), lit_date(p.end).alias("to_date"), "*")


def _values(df: DataFrame, p: Period, **cols) -> DataFrame:
    exprs = [cols.get(k, F.lit(None).cast(MONEY)).alias(k) for k in _PARTS]
    return _tag(df.select("account_rk", *exprs), p).withColumn(
        "cls", F.lit(None).cast("struct<ledger_account:string,characteristic:string,is_rub:boolean>"))


def account_measures(marts: Marts, accounts: DataFrame, periods: list[Period]) -> DataFrame:
    """Per (period, account in scope): classification and the four rouble values."""
    for p in periods:
        if p.start < marts.period.start or p.end > marts.period.end:
            raise ValueError(f"period {p} is outside the marts' period {marts.period}")
    parts = []
    for p in periods:
        scope = latest_version_in(accounts, p).select(
            "account_rk",
            F.struct(
                ledger_prefix(F.col("account_number")).alias("ledger_account"),
                F.col("char_type").alias("characteristic"),
                is_rub(F.col("currency_code")).alias("is_rub"),
            ).alias("cls"),
        )
        parts.append(_tag(scope, p).select(
            "from_date", "to_date", "account_rk", *[F.lit(None).cast(MONEY).alias(k) for k in _PARTS], "cls"))
        # Opening: the marts' opening position when the period starts with
        # them, else the closing balance of the day before.
        if p.start == marts.period.start:
            opening = marts.opening.select("account_rk", F.col("balance_out_rub").alias("v"))
        else:
            opening = marts.closing(p.opening_date).select("account_rk", F.col("balance_out_rub").alias("v"))
        parts.append(_values(opening, p, bin=F.col("v")))
        t = marts.turnover.filter(F.col("on_date").between(lit_date(p.start), lit_date(p.end)))
        parts.append(_values(t, p, tdeb=F.col("debet_amount_rub"), tcre=F.col("credit_amount_rub")))
        parts.append(_values(marts.closing(p.end), p, bout=F.col("balance_out_rub")))
    allp = reduce(lambda a, b: a.unionByName(b), parts)
    return (
        allp.groupBy("from_date", "to_date", "account_rk")
        .agg(F.max("cls").alias("cls"), *[F.sum(k).cast(MONEY).alias(k) for k in _PARTS])
        .filter(F.col("cls").isNotNull())
        .select("from_date", "to_date", "account_rk", "cls.*", *_PARTS)
    )


def period_chapters(ledger: DataFrame, periods: list[Period]) -> DataFrame:
    """Chart rows valid on each period's last day, tagged by period; checked to be small and broadcast."""
    parts = [_tag(chapters_on(ledger, p.end), p) for p in periods]
    return bounded_broadcast(reduce(lambda a, b: a.unionByName(b), parts), SMALL_DIMENSION_ROWS)


def f101_detail(marts: Marts, accounts: DataFrame, ledger: DataFrame, periods: list[Period]) -> DataFrame:
    """Form 101 rows with the chart attributes used to place them (section, first-order account)."""
    per_acc = account_measures(marts, accounts, periods)
    ch = period_chapters(ledger, periods).select(
        "from_date", "to_date", "ledger_account", "chapter", "section_number", "ledger1_account")
    placed = per_acc.join(ch, ["from_date", "to_date", "ledger_account"], "inner")

    def part(k: str, rub: bool):
        cond = F.col("is_rub") if rub else ~F.col("is_rub")
        return F.sum(F.when(cond, F.col(k))).cast(MONEY)

    aggs = []
    for name, k in (("balance_in", "bin"), ("turn_deb", "tdeb"), ("turn_cre", "tcre"), ("balance_out", "bout")):
        aggs += [part(k, True).alias(f"{name}_rub"), part(k, False).alias(f"{name}_val")]
    g = placed.groupBy(*KEY_COLUMNS).agg(
        *aggs, F.max("section_number").alias("section_number"), F.max("ledger1_account").alias("ledger1_account"))
    out = g
    for name in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        r = F.coalesce(F.col(f"{name}_rub"), zero())
        v = F.coalesce(F.col(f"{name}_val"), zero())
        out = (out.withColumn(f"{name}_rub", r).withColumn(f"{name}_val", v)
               .withColumn(f"{name}_total", (r + v).cast(MONEY)))
    return out.select(*F101_COLUMNS, "section_number", "ledger1_account")


def f101_report(marts: Marts, accounts: DataFrame, ledger: DataFrame, periods: list[Period]) -> DataFrame:
    """Form 101 for each period in `periods`; `marts` must cover all of them."""
    return f101_detail(marts, accounts, ledger, periods).select(*F101_COLUMNS)


def turnover_by_day(turnover: DataFrame, accounts: DataFrame, ledger: DataFrame, periods: list[Period]) -> DataFrame:
    """Rouble turnover per day, chapter and ledger account, with accounts placed as in the report of each period."""
    scope = reduce(DataFrame.unionByName, [_tag(latest_version_in(accounts, p), p) for p in periods]).select(
        "from_date", "to_date", "account_rk", ledger_prefix(F.col("account_number")).alias("ledger_account"),
        is_rub(F.col("currency_code")).alias("is_rub"))
    placed = scope.join(period_chapters(ledger, periods).select("from_date", "to_date", "ledger_account", "chapter"),
                        ["from_date", "to_date", "ledger_account"])
    # The period is part of the key, so that an account's days meet its one row of that period.
    period = F.coalesce(*[F.when(F.col("on_date").between(lit_date(p.start), lit_date(p.end)), lit_date(p.start)) for p in periods])
    rows = turnover.withColumn("from_date", period).join(placed, ["from_date", "account_rk"])
    part = lambda value, rub: F.coalesce(F.sum(F.when(F.col("is_rub") == rub, F.col(value))), zero()).cast(MONEY)
    sums = rows.groupBy("on_date", "chapter", "ledger_account").agg(*[
        part(value, rub).alias(f"{name}_{kind}") for name, value in (("turn_deb", "debet_amount_rub"), ("turn_cre", "credit_amount_rub"))
        for kind, rub in (("rub", True), ("val", False))])
    total = lambda name: (F.col(f"{name}_rub") + F.col(f"{name}_val")).cast(MONEY).alias(f"{name}_total")
    return sums.select("on_date", "chapter", "ledger_account", "turn_deb_rub", "turn_deb_val", total("turn_deb"),
                       "turn_cre_rub", "turn_cre_val", total("turn_cre"))


def ledger_rollup(detail: DataFrame) -> DataFrame:
    """Totals rolled up the chart: ledger account, first-order account, section, chapter, grand total."""
    measures = ["balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total"]
    g = detail.rollup("chapter", "section_number", "ledger1_account", "ledger_account").agg(
        *[F.sum(m).cast(MONEY).alias(m) for m in measures], F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "ledger").when(F.col("_gid") == 1, "ledger1")
        .when(F.col("_gid") == 3, "section").when(F.col("_gid") == 7, "chapter").otherwise("total")
    )
    return g.select(level.alias("level"), "chapter", F.col("section_number").cast("int"),
                    F.col("ledger1_account").cast("int"), "ledger_account", *measures)
