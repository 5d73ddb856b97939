"""Posting legs and daily turnover in account currency.

A posting moves money from its credit account to its debit account, each side
in its own account's currency. Splitting it into legs is a generator over one
scan (`inline` of a two-element array), not a union of two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import AMOUNT, MONEY, amount0


def posting_legs(postings: DataFrame) -> DataFrame:
    """Two rows per posting, repeats kept: side 'D' for the debit account, 'C' for the credit one."""
    legs = F.inline(
        F.array(
            F.struct(
                F.lit("D").alias("side"),
                F.col("debet_account_rk").alias("account_rk"),
                F.col("debet_amount").alias("amount"),
            ),
            F.struct(
                F.lit("C").alias("side"),
                F.col("credit_account_rk").alias("account_rk"),
                F.col("credit_amount").alias("amount"),
            ),
        )
    )
    return postings.select("oper_date", "src_file", "src_line", legs).select(
        "oper_date", "account_rk", "side", "amount", "src_file", "src_line"
    )


def money_legs(postings: DataFrame, *beside: str) -> DataFrame:
    """One row per leg as (on_date, account_rk, debet, credit), exact 2-place amounts, null as 0; `beside` are columns to keep."""
    z = F.lit(0).cast(AMOUNT)
    legs = F.inline(
        F.array(
            F.struct(
                F.col("debet_account_rk").alias("account_rk"),
                amount0("debet_amount").alias("debet"),
                z.alias("credit"),
            ),
            F.struct(
                F.col("credit_account_rk").alias("account_rk"),
                z.alias("debet"),
                amount0("credit_amount").alias("credit"),
            ),
        )
    )
    return postings.select(F.col("oper_date").alias("on_date"), *beside, legs)


def daily_turnover(postings: DataFrame, *beside: str) -> DataFrame:
    """Debit and credit totals and the number of legs per (on_date, account_rk) and the columns `beside`.

    The aggregate runs partially on the map side, so an account that takes a
    large share of all postings reaches the shuffle as one row per partition
    and day.
    """
    return (
        money_legs(postings, *beside)
        .groupBy("on_date", "account_rk", *beside)
        .agg(
            F.sum("debet").cast(MONEY).alias("debet_amount"),
            F.sum("credit").cast(MONEY).alias("credit_amount"),
            F.count(F.lit(1)).alias("n_legs"),
        )
    )
