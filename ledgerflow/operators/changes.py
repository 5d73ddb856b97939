"""Which accounts' marts a change of a detail table affects, and from which day on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accounts_changed_by(table: str, rows: DataFrame, accounts: DataFrame) -> DataFrame | None:
    """(account_rk, since) for rows that were added, replaced or removed; null for tables that no mart reads.

    `accounts` tells which accounts are held in a currency whose rate changed.
    """
    if table == "ft_posting_f":
        legs = rows.select(F.col("oper_date").alias("since"), F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk"))
    elif table == "md_account_d":
        legs = rows.select(F.col("data_actual_date").alias("since"), "account_rk")
    elif table == "ft_balance_f":
        # A closing balance opens the next day.
        legs = rows.select(F.date_add("on_date", 1).alias("since"), "account_rk")
    elif table == "md_exchange_rate_d":
        since = rows.groupBy("currency_rk").agg(F.min("data_actual_date").alias("since"))
        legs = accounts.select("account_rk", "currency_rk").distinct().join(since, "currency_rk")
    else:
        return None
    return legs.groupBy("account_rk").agg(F.min("since").alias("since"))
