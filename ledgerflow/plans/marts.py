"""Turnover, balance and calendar reports over the first quarter of 2018."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lit_date
from ledgerflow.functions.text import ledger_prefix
from ledgerflow.operators import legs as L
from ledgerflow.operators import marts as M
from ledgerflow.operators import statements as S
from ledgerflow.operators import versions as V
from ledgerflow.params import QUARTER, Period
from ledgerflow.sources.tables import current_table, read_table


def quarter_marts(spark: SparkSession, folder: str, period: Period = QUARTER) -> M.Marts:
    """Both marts for `period` from the current rows of the detail tables."""
    postings = read_table(spark, folder, "ft_posting_f")
    accounts = current_table(spark, folder, "md_account_d")
    rates = current_table(spark, folder, "md_exchange_rate_d")
    balances = current_table(spark, folder, "ft_balance_f")
    return M.build_marts(postings, accounts, rates, M.opening_positions(balances, period), period)


def posting_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting split into its debit and credit leg."""
    return L.posting_legs(read_table(spark, folder, "ft_posting_f"))


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit totals per account and day in account currency, over all postings."""
    return L.daily_turnover(read_table(spark, folder, "ft_posting_f")).select(
        "on_date", "account_rk", "debet_amount", "credit_amount")


def account_turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart for the quarter: debit and credit per account and day, in currency and roubles."""
    return quarter_marts(spark, folder).turnover


def account_balance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart for the quarter: closing balance per account and valid day."""
    return quarter_marts(spark, folder).balance


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's postings of the quarter in order, each with its counterparty and the balance after it."""
    opening = M.opening_positions(current_table(spark, folder, "ft_balance_f"), QUARTER).select("account_rk", "open_amt")
    return S.account_statements(read_table(spark, folder, "ft_posting_f"), current_table(spark, folder, "md_account_d"), opening, QUARTER)


def opening_balance_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded 2017-12-31 balances with rouble values: the first day of the balance mart."""
    return M.opening_balance_seed(
        current_table(spark, folder, "ft_balance_f"),
        current_table(spark, folder, "md_currency_d"),
        current_table(spark, folder, "md_exchange_rate_d"),
        QUARTER.opening_date,
    )


def account_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """A row per account and valid day of the quarter, with the version in force."""
    return V.account_day_calendar(current_table(spark, folder, "md_account_d"), QUARTER).select(
        "on_date", "account_rk", "data_actual_date", "account_number", "char_type", "currency_rk", "currency_code")


def postings_with_account(spark: SparkSession, folder: str) -> DataFrame:
    """Posting legs with the account version valid on their date; legs without one are dropped."""
    legs = L.posting_legs(read_table(spark, folder, "ft_posting_f"))
    joined = V.legs_with_account(legs, current_table(spark, folder, "md_account_d"))
    return joined.select(
        "oper_date", "account_rk", "side", "amount", "account_number", "char_type", "currency_code",
        ledger_prefix(F.col("account_number")).alias("ledger_account"),
    )


def daily_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The rate in force per foreign currency and day from 2017-12-31 to 2018-03-31."""
    return V.rate_calendar(current_table(spark, folder, "md_exchange_rate_d"),
                           Period(QUARTER.opening_date, QUARTER.end))


def classify_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger account, rouble flag and balance sign of each account version."""
    return V.classify_accounts(current_table(spark, folder, "md_account_d"))


def accounts_valid_on(spark: SparkSession, folder: str) -> DataFrame:
    """The account versions valid on 2018-02-15."""
    return V.accounts_valid_on(current_table(spark, folder, "md_account_d"), "2018-02-15")


def account_ledger_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each account of the quarter with its ledger account, type and chapter."""
    return V.account_ledger_map(current_table(spark, folder, "md_account_d"),
                                current_table(spark, folder, "md_ledger_account_s"), QUARTER)


def balance_as_of(spark: SparkSession, folder: str, as_of: str = "2018-02-20") -> DataFrame:
    """Every account's balance on 2018-02-20 with its currency and type."""
    m = quarter_marts(spark, folder)
    day = lit_date(as_of)
    return m.days.filter((F.col("on_date") == day) & F.col("v").isNotNull()).select(
        "account_rk", F.col("v.currency_code").alias("currency_code"), F.col("v.char_type").alias("char_type"),
        "balance_out", "balance_out_rub")
