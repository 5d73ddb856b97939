"""Stored tables: partitions replaced whole, merges by bucket, ids that never repeat, and the log. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.merge import upsert
from ledgerflow.sources.warehouse import AuditLog, Warehouse
from ledgerflow.streaming import lateness

D = dt.date
BALANCES = "on_date date, account_rk long, currency_rk long, balance_out double, src_file string, src_line int, loaded_at timestamp_ntz"


def balances(spark, rows):
    return spark.createDataFrame([(D(2017, 12, 31), k, 34, v, "f", k, None) for k, v in rows], BALANCES)


def test_failed_write_keeps_the_old_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_all("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(Exception):
        wh.replace_all("t", wh.read("t").withColumn("v", F.raise_error(F.lit("broken")).cast("string")))
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a")]


def test_replaced_days_may_end_up_empty(spark, scratch):
    wh, schema = Warehouse(spark, scratch), "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)"
    wh.replace("dm_account_balance_f", spark.createDataFrame([(D(2018, 2, d), 1, d, d) for d in (14, 15, 16, 17)], "on_date date, account_rk long, a int, b int").selectExpr(
        "on_date", "account_rk", "cast(a as decimal(23,8)) balance_out", "cast(b as decimal(23,8)) balance_out_rub"))
    wh.replace("dm_account_balance_f", spark.createDataFrame([], schema), [D(2018, 2, 15), D(2018, 2, 16)])
    assert sorted(r.on_date.day for r in wh.read("dm_account_balance_f").collect()) == [14, 17]
    assert wh.read("dm_account_balance_f").columns == ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def test_merge_counts_and_writes_only_touched_buckets(spark, scratch):
    wh, key = Warehouse(spark, scratch), ["on_date", "account_rk"]
    assert wh.merge("ft_balance_f", balances(spark, [(k, 1.0) for k in range(200)]), key) == {"inserted": 200, "updated": 0}
    files = lambda: {r[0] for r in wh.partitions("ft_balance_f").select("_metadata.file_path").distinct().collect()}
    before = files()
    assert wh.merge("ft_balance_f", balances(spark, [(5, None), (1000, 3.0)]), key) == {"inserted": 1, "updated": 1}
    assert len(before - files()) <= 2
    stored = {r.account_rk: r.balance_out for r in wh.read("ft_balance_f").collect()}
    assert len(stored) == 201 and stored[5] is None and stored[6] == 1.0


def test_reloaded_files_replace_their_rows_and_ids_never_repeat(spark, scratch):
    wh, schema = Warehouse(spark, scratch), "src_file string, src_line int"
    a, b = (f"ft_posting_f_2018010{i}_1.csv" for i in (1, 2))
    load = lambda names: spark.createDataFrame([(n, i) for n in names for i in range(3)], schema)
    # Both loads take their ids before either one is stored.
    first, second = wh.numbered("ft_posting_f", load([a, b])), Warehouse(spark, scratch).numbered("ft_posting_f", load([a]))
    wh.replace_files("ft_posting_f", first, load([a, b]), "src_file")
    wh.replace_files("ft_posting_f", second, load([a]), "src_file")
    rows = wh.read("ft_posting_f").collect()
    assert sorted((r.src_file, r.src_line) for r in rows) == [(n, i) for n in (a, b) for i in range(3)]
    ids = {r.id for r in first.collect()} | {r.id for r in second.collect()}
    assert len(ids) == 9 and {r.id for r in rows} <= ids


def test_update_and_delete(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_all("t", spark.createDataFrame([(1, 10), (2, 20), (3, None)], "k int, v int"))
    assert wh.change("t", F.col("v") > 15, {"v": F.col("v") * 2}) == 1
    assert wh.change("t", F.col("k") == 1) == 1
    assert sorted((r.k, r.v) for r in wh.read("t").collect()) == [(2, 40), (3, None)]


def test_upsert_takes_nulls_of_the_batch(spark):
    target = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "k int, a string, b int")
    batch = spark.createDataFrame([(2, None, 7), (3, "z", None)], "k int, a string, b int")
    once = upsert(target, batch, ["k"])
    want = [(1, "x", 5), (2, None, 7), (3, "z", None)]
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in upsert(once, batch, ["k"]).collect()) == want


def test_log_keeps_entries_of_failed_steps(spark, scratch):
    log = AuditLog(Warehouse(spark, scratch))
    with log.step("good"):
        pass
    with pytest.raises(ValueError), log.step("bad"):
        raise ValueError("no")
    rows = log.read().collect()
    assert sorted(r.message for r in rows) == ["bad: failed: ValueError: no", "bad: start", "good: end", "good: start"]
    assert len({r.id for r in rows}) == 4


class Watched(Warehouse):
    """Keeps which tables were written, and whether their rows were shuffled for it."""

    def __init__(self, *args):
        super().__init__(*args)
        self.writes = []

    def save(self, table, rows, balanced=True):
        self.writes.append((table, balanced))
        super().save(table, rows, balanced)


def test_a_given_table_is_changed_in_one_write(spark, scratch):
    rows = [(D(2018, 2, d), d, f"ft_posting_f_201802{d}_1.csv") for d in (14, 15, 16)]
    spark.createDataFrame(rows, "oper_date date, debet_account_rk long, src_file string").write.parquet(f"{scratch}/given/ft_posting_f.parquet")
    wh = Watched(spark, f"{scratch}/wh", f"{scratch}/given")
    assert wh.change("ft_posting_f", F.col("oper_date") > F.lit(D(2018, 2, 14))) == 2
    assert [r.debet_account_rk for r in wh.read("ft_posting_f").collect()] == [14]
    assert wh.writes == [("ft_posting_f", False)]
    assert wh.change("ft_posting_f", F.col("debet_account_rk") == 14, {"debet_account_rk": F.lit(7).cast("long")}) == 1
    assert [r.debet_account_rk for r in wh.read("ft_posting_f").collect()] == [7]


def test_a_batch_of_late_totals_is_shuffled_once(spark, scratch):
    wh = Watched(spark, scratch)
    batch = spark.createDataFrame([(D(2018, 2, 1), 1, 2, 5.0, 5.0, "ft_posting_f_20180201_1.csv", dt.datetime(2018, 2, 2))],
                                  "oper_date date, debet_account_rk long, credit_account_rk long, debet_amount double, credit_amount double, src_file string, loaded_at timestamp_ntz")
    lateness.apply_batch(wh, batch, 0)
    assert lateness.turnover_result(wh).count() == 2
    assert not any(balanced for _, balanced in wh.writes)
