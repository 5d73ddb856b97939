"""Account statements: every posting of an account with the balance after it.

An account can take a large share of all postings, so no task ever holds all of
its entries. They are cut into pieces, at most one day and a range of lines of one
file each. Entries are numbered and summed within their piece; the pieces, a few
rows an account and day, are summed in order, and each piece's start is added to
its entries. Versions and opening balances are joined to pieces only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lit_date
from ledgerflow.functions.money import MONEY, amount0, balance_sign, zero
from ledgerflow.operators.versions import legs_with_account
from ledgerflow.params import Period

# Lines of one file whose entries of one account are numbered together.
PIECE_LINES = 1_000_000
PIECE = ["account_rk", "on_date", "src_file", "lines"]


def entries(postings: DataFrame) -> DataFrame:
    """Two rows per posting: each account's side with its counterparty and the amount as stored."""
    side = lambda debit, own, other, amount: F.struct(
        F.lit(debit).alias("debit"), F.col(own).alias("account_rk"), F.col(other).alias("counterparty_rk"), F.col(amount).alias("stored"))
    both = F.inline(F.array(side(True, "debet_account_rk", "credit_account_rk", "debet_amount"),
                            side(False, "credit_account_rk", "debet_account_rk", "credit_amount")))
    return postings.select(F.col("oper_date").alias("on_date"), "src_file", "src_line",
                           F.floor(F.col("src_line") / PIECE_LINES).alias("lines"), both)


def exact(legs: DataFrame) -> DataFrame:
    """`legs` with exact amounts and their effect on debits less credits."""
    amount = amount0("stored")
    return legs.withColumns({"amount": amount.cast(MONEY), "moved": F.when(F.col("debit"), amount).otherwise(-amount).cast(MONEY)})


def account_statements(postings: DataFrame, accounts: DataFrame, opening: DataFrame, period: Period) -> DataFrame:
    """Every entry of `period` whose account has a valid version that day, numbered per account, with the balance after it.

    `opening` holds (account_rk, open_amt). An account's entries go by date, file and
    line, debit before credit; repeated postings are entries of their own.
    """
    legs = entries(postings.filter(F.col("oper_date").between(lit_date(period.start), lit_date(period.end))))
    totals = exact(legs).groupBy(*PIECE).agg(F.count(F.lit(1)).alias("n"), F.sum("moved").alias("moved"))
    before = Window.partitionBy("account_rk").orderBy("on_date", "src_file", "lines").rowsBetween(Window.unboundedPreceding, -1)
    sign = balance_sign(F.col("char_type"))
    pieces = legs_with_account(totals, accounts, "on_date").join(opening, "account_rk", "left").select(
        *PIECE, sign.alias("sign"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("entries_before"),
        (F.coalesce("open_amt", zero()) + F.coalesce(F.sum(sign * F.col("moved")).over(before), zero())).alias("balance_before"))
    order = ["src_line", F.desc("debit"), "counterparty_rk", "amount"]
    so_far = Window.partitionBy(*PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Amounts become exact after the shuffle: as decimals they are three times as wide.
    numbered = exact(legs.repartition(*PIECE)).withColumns({"entry": F.row_number().over(so_far), "moved": F.sum("moved").over(so_far)})
    return numbered.join(pieces, PIECE).select(
        "account_rk", (F.col("entries_before") + F.col("entry")).alias("entry_no"), "on_date",
        F.when(F.col("debit"), "debit").otherwise("credit").alias("side"), "counterparty_rk", "amount",
        (F.col("balance_before") + F.col("sign") * F.col("moved")).cast(MONEY).alias("balance_after"))
