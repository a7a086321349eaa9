"""The shift of categories keeps its laws."""

import pytest
from pyspark.sql import functions as F

from riskline.plans import population
from tests import oracle


def test_equals_sql(spark, sf001):
    oracle.assert_matches(population.category_drift_daily(spark, sf001), sf001, population.CATEGORY_SHIFT_SQL)


def test_laws(spark):
    people = spark.createDataFrame([("a", None), ("a", "x"), ("b", "x"), ("A ", None)], "c string, d string").withColumn("n", F.lit(1))
    usual = population.level_shares(people, ["c", "d"], "n")

    def shift(rows, expected=usual):
        days = spark.createDataFrame(rows, "day int, c string, d string, n int")
        return {(r.day, r.column): r["shift"] for r in population.category_shift(population.level_shares(days, ["c", "d"], "n", ("day",)), expected, ("day",)).collect()}

    same = [(1, "a", "x", 4), (1, "b", "x", 2), (1, "A ", None, 2), (1, None, None, 0)]
    found = shift(same + [(2, "z", "z", 3), (3, "a", None, 1)])
    assert found[1, "c"] == 0 and found[2, "c"] == found[2, "d"] == 1
    assert found[3, "c"] == pytest.approx(0.5) and found[3, "d"] == pytest.approx(0.5)
    renamed = population.level_shares(people.replace("a", "other", "c"), ["c", "d"], "n")
    assert shift([(3, "other", None, 1)], renamed) == {k: v for k, v in found.items() if k[0] == 3}
