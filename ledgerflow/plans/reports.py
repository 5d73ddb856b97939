"""Analytical reports over the quarter: positions, averages, rankings, flows, activity, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import analysis as A
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import versions as V
from ledgerflow.params import QUARTER
from ledgerflow.plans.marts import quarter_marts
from ledgerflow.sources.tables import current_table, read_table


def _postings(spark, folder):
    return read_table(spark, folder, "ft_posting_f")


def revalued_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency balances revalued at each day's rate versus their book rouble value."""
    return A.revalued_balances(quarter_marts(spark, folder))


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily balance per account and month."""
    return A.average_daily_balance(quarter_marts(spark, folder).balance)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts valid in the quarter with no counted posting."""
    m = quarter_marts(spark, folder)
    cal = V.account_day_calendar(current_table(spark, folder, "md_account_d"), QUARTER)
    return A.dormant_accounts(cal, m.turnover)


def negative_balance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that go below zero: first day, number of days, lowest balance."""
    return A.negative_balance_days(quarter_marts(spark, folder).balance)


def currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Net open position per currency and day."""
    return A.currency_position(quarter_marts(spark, folder))


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts with the largest rouble turnover per month."""
    return A.top_accounts_by_turnover(quarter_marts(spark, folder).turnover, 10)


def counterparty_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flows between debit and credit account pairs."""
    return A.counterparty_flows(_postings(spark, folder), QUARTER)


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: leg counts, first and last date, distinct counterparties."""
    return A.account_activity_summary(_postings(spark, folder), QUARTER)


def branch_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per sending branch and date, with the late count."""
    return A.branch_daily_volume(_postings(spark, folder))


def late_postings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting file: back-dated rows and how far back they reach."""
    return A.late_postings_report(_postings(spark, folder))


def daily_double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, rouble debits against credits in the turnover mart."""
    return A.daily_double_entry_check(quarter_marts(spark, folder).turnover)


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counterparties per account (HyperLogLog, about 1% error)."""
    return A.approx_distinct_counterparties(_postings(spark, folder), QUARTER)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of debit amounts per month."""
    return A.approx_amount_quantiles(_postings(spark, folder), QUARTER)


def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts posting per day."""
    return A.approx_daily_active_accounts(_postings(spark, folder))


def forecast_month_end_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's balance projected to the next month end from its last 30 days of balances."""
    return FC.forecast_month_end(quarter_marts(spark, folder).balance)


def posting_anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting scored for review by amount, counterparty pair, delivery lag and account validity."""
    return FC.posting_anomaly_score(_postings(spark, folder), current_table(spark, folder, "md_account_d"))
