import pytest

from ledgerflow.plans import marts as P
from ledgerflow.plans.sql import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["account_turnover_mart", "account_balance_mart"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_reference_sql(spark, request, name, folder):
    f = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, f), f, reference_sql(name))
