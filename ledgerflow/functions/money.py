"""Exact decimal money arithmetic.

Detail tables store amounts and rates as doubles. Every computation first
turns them into decimals through their shortest decimal text, so 0.1 stays
0.1, then works in decimal(23,8) as the marts declare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
# Source amounts are kopeck-exact: an amount is its double rounded to 2 places.
AMOUNT = T.DecimalType(21, 2)
# Exchange rates carry up to 8 decimal places.
RATE = T.DecimalType(14, 8)

# Numeric currency codes of the rouble: the current one and the legacy one.
ROUBLE_CODES = ("643", "810")

# Account types: active (Cyrillic A, U+0410) and passive (Cyrillic Pe, U+041F).
ACTIVE = "А"
PASSIVE = "П"


def amount(c: Column | str) -> Column:
    """An amount as an exact 2-place decimal; null stays null."""
    return F.col(c).cast(AMOUNT) if isinstance(c, str) else c.cast(AMOUNT)


def amount0(c: Column | str) -> Column:
    """An amount as an exact 2-place decimal with null counted as 0."""
    return F.coalesce(amount(c), F.lit(0).cast(AMOUNT))


def money(c: Column) -> Column:
    return c.cast(MONEY)


def rate(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(RATE)


def to_rub(value: Column, rate_col: Column) -> Column:
    """value x rate, rounded half up to 8 places, as money.

    The value is brought to decimal(23,8) first so the product is exact
    before rounding.
    """
    return F.round(value.cast(MONEY) * rate_col.cast(RATE), 8).cast(MONEY)


def is_rub(currency_code: Column) -> Column:
    return currency_code.isin(*ROUBLE_CODES)


def balance_sign(char_type: Column) -> Column:
    """+1 for active accounts, -1 for passive ones, null for any other type."""
    return F.when(char_type == ACTIVE, F.lit(1)).when(char_type == PASSIVE, F.lit(-1))


def zero() -> Column:
    return F.lit(0).cast(MONEY)
