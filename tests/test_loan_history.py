"""Earlier loans with the lender as features."""

import pytest

from riskline.plans import layers, loan_history
from tests import oracle


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_equals_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    found = loan_history.gold_with_loan_history(spark, folder)
    assert found.columns == [*layers.gold_table(spark, folder).columns, *loan_history.ADDED]
    oracle.assert_matches(found, folder, loan_history.GOLD_WITH_LOANS_SQL)


def test_gain(spark, sf001):
    rows = {r.feature_set: r for r in loan_history.loan_history_gain(spark, sf001, rounds=2).collect()}
    base, extended = rows["base"], rows["extended"]
    assert (base.n_train, base.n_test, base.positives) == (extended.n_train, extended.n_test, extended.positives)
    assert base.auc_gain == 0 and extended.auc_gain == pytest.approx(extended.auc - base.auc)
