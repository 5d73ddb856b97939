"""Checks of delivered Form 101 rows: against the computed report, and against themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import F101_MEASURES
from ledgerflow.functions.money import ACTIVE, MONEY, PASSIVE

KEY = ["from_date", "to_date", "ledger_account"]


def _long(df: DataFrame, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias(value)) for m in F101_MEASURES])
    return df.select(*KEY, F.inline(pairs))


def reconcile(delivered: DataFrame, computed: DataFrame) -> DataFrame:
    """Measure by measure comparison per (from_date, to_date, ledger_account).

    Computed rows are summed per key first (a ledger account can appear under
    several types); rows then meet in one full outer join on the key.
    """
    comp = computed.groupBy(*KEY).agg(*[F.sum(m).cast(MONEY).alias(m) for m in F101_MEASURES])
    d = _long(delivered, "delivered").withColumn("_d", F.lit(True))
    c = _long(comp, "computed").withColumn("_c", F.lit(True))
    j = d.join(c, KEY + ["measure"], "full_outer")
    status = (
        F.when(F.col("_d").isNull(), "only_computed")
        .when(F.col("_c").isNull(), "only_delivered")
        .when(F.col("delivered").isNotNull() & F.col("computed").isNotNull()
              & (F.col("delivered") == F.col("computed")), "match")
        .otherwise("differ")
    )
    return j.select(*KEY, "measure", "delivered", "computed", status.alias("status"))


def upload_consistency(delivered: DataFrame) -> DataFrame:
    """Failing checks of delivered rows: totals equal rub + val, and balances move by the turnover."""
    checks = []
    for name in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        r, v, t = F.col(f"{name}_rub"), F.col(f"{name}_val"), F.col(f"{name}_total")
        null = r.isNull() | v.isNull() | t.isNull()
        checks.append(F.struct(F.lit(f"total_{name}").alias("check"),
                               F.when(null, "null").when(t != r + v, "mismatch").alias("reason")))
    i, d, c, o = (F.col(x) for x in ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total"))
    ch = F.col("characteristic")
    expected = F.when(ch == ACTIVE, i + d - c).when(ch == PASSIVE, i - d + c)
    null = i.isNull() | d.isNull() | c.isNull() | o.isNull()
    checks.append(F.struct(F.lit("movement").alias("check"),
                           F.when(ch.isin(ACTIVE, PASSIVE) & null, "null")
                           .when(expected.isNotNull() & (o != expected), "mismatch").alias("reason")))
    return delivered.select(*KEY, F.inline(F.array(*checks))).filter(F.col("reason").isNotNull())
