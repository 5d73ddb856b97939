"""Text expressions over account numbers and extract file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ledger_prefix(account_number: Column) -> Column:
    """The ledger (balance) account: the first five characters of an account number."""
    return F.substring(account_number, 1, 5)


def ledger_code(ledger_account: Column) -> Column:
    """A ledger account number written as five digits."""
    return F.lpad(ledger_account.cast("string"), 5, "0")


def branch_of(src_file: Column) -> Column:
    """The four-digit branch code just before '.csv' at the end of a file name."""
    return F.regexp_extract(src_file, r"([0-9]{4})\.csv$", 1)


def posting_file_date(src_file: Column) -> Column:
    """The date in a posting file name: eight digits after 'ft_posting_f_'."""
    digits = F.regexp_extract(src_file, r"ft_posting_f_([0-9]{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
