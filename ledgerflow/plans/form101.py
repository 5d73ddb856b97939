"""Form 101 reports: January, its parts, every month of the quarter, and the chart rollup."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import form101 as F101
from ledgerflow.operators import marts as M
from ledgerflow.operators.loading import f101_lines, f101_rows
from ledgerflow.operators.reconcile import reconcile, upload_consistency
from ledgerflow.params import JANUARY, QUARTER, Period
from ledgerflow.plans.marts import quarter_marts
from ledgerflow.session import settled, written
from ledgerflow.sources.tables import current_table, read_table

OPENING = ["balance_in_rub", "balance_in_val", "balance_in_total"]
TURNOVER = ["turn_deb_rub", "turn_deb_val", "turn_deb_total", "turn_cre_rub", "turn_cre_val", "turn_cre_total"]
CLOSING = ["balance_out_rub", "balance_out_val", "balance_out_total"]


def form101(spark: SparkSession, folder: str, periods: list[Period], detail: bool = False) -> DataFrame:
    """Form 101 for `periods`, with marts built once over the span they cover."""
    # Balances roll forward from the loaded opening balances, so the marts
    # always start on the day after them, whatever the first period is.
    span = Period(QUARTER.start, max([QUARTER.start, *(p.end for p in periods)]))
    marts = materialized(spark, quarter_marts(spark, folder, span))
    accounts = current_table(spark, folder, "md_account_d")
    ledger = current_table(spark, folder, "md_ledger_account_s")
    if detail:
        return F101.f101_detail(marts, accounts, ledger, periods)
    return F101.f101_report(marts, accounts, ledger, periods)


def materialized(spark: SparkSession, marts: M.Marts) -> M.Marts:
    """The marts re-derived from their spans in the checkpoint folder.

    Form 101 reads the marts in several places per period; writing the spans
    once, without a row for every day, is cheaper than recomputing them for
    every consumer.
    """
    return M.marts_from_spans(written(M.stored_columns(marts.spans), "spans"), marts.period)


def turnover_by_ledger_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble turnover per ledger account and chapter over the quarter, as the monthly reports place accounts."""
    return F101.turnover_by_day(quarter_marts(spark, folder).turnover, current_table(spark, folder, "md_account_d"),
                                current_table(spark, folder, "md_ledger_account_s"), QUARTER.months())


def f101_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for January 2018."""
    return form101(spark, folder, [JANUARY])


def f101_opening(spark: SparkSession, folder: str) -> DataFrame:
    """The opening-balance measures of January's Form 101."""
    return f101_report(spark, folder).select(*F101.KEY_COLUMNS, *OPENING)


def f101_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The debit and credit turnover measures of January's Form 101."""
    return f101_report(spark, folder).select(*F101.KEY_COLUMNS, *TURNOVER)


def f101_closing(spark: SparkSession, folder: str) -> DataFrame:
    """The closing-balance measures of January's Form 101."""
    return f101_report(spark, folder).select(*F101.KEY_COLUMNS, *CLOSING)


def f101_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for January, February and March 2018 in one run."""
    return form101(spark, folder, QUARTER.months())


def ledger_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """January's Form 101 totals rolled up to first-order account, section, chapter and grand total."""
    return F101.ledger_rollup(form101(spark, folder, [JANUARY], detail=True))


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    # The parsed lines feed every measure's rule; settled, the plan stays small.
    return settled(f101_rows(settled(f101_lines(read_table(spark, folder, "landing_lines")))))


def f101_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered Form 101 files against the report computed from detail data, measure by measure.

    No report can be computed for a period that begins before the loaded opening
    balances or ends before it begins; its rows have only delivered values.
    """
    delivered = _delivered(spark, folder)
    found = delivered.select("from_date", "to_date").distinct().filter(
        (F.col("from_date") >= F.lit(QUARTER.start)) & (F.col("to_date") >= F.col("from_date"))).collect()
    periods = [Period(r[0], r[1]) for r in found]
    if not periods:
        return reconcile(delivered, delivered.limit(0))
    return reconcile(delivered, form101(spark, folder, sorted(periods, key=lambda p: p.start)))


def f101_upload_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered Form 101 rows whose totals or balance movement do not add up."""
    return upload_consistency(_delivered(spark, folder))
