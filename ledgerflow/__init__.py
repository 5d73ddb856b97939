"""Bank accounting warehouse on Spark.

Loads bank extract files into typed detail tables, computes daily turnover and
running balances per account in account currency and roubles, and aggregates
them into the Form 101 trial balance. Everything runs as DataFrame jobs with
exact decimal arithmetic.
"""

from ledgerflow.params import Period

__all__ = ["Period"]
