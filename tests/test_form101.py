import pytest

from ledgerflow.plans import form101 as P
from ledgerflow.plans.sql import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_f101_matches_reference_sql(spark, request, folder):
    f = request.getfixturevalue(folder)
    assert_same(P.f101_report(spark, f), f, reference_sql("f101_report"))


def test_by_month_chains_balances(spark, sf001):
    rows = P.f101_by_month(spark, sf001).collect()
    months = sorted({r.from_date for r in rows})
    assert len(months) == 3
    for r in rows:
        assert r.balance_in_total == r.balance_in_rub + r.balance_in_val
        assert r.balance_out_total == r.balance_out_rub + r.balance_out_val


def test_rollup_levels(spark, sf001):
    rows = P.ledger_rollup(spark, sf001).collect()
    levels = {r.level for r in rows}
    assert levels == {"ledger", "ledger1", "section", "chapter", "total"}
    total = [r for r in rows if r.level == "total"][0]
    ledger_sum = sum(r.balance_out_total for r in rows if r.level == "ledger")
    assert total.balance_out_total == ledger_sum
