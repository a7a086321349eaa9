"""Property checks against brute-force or pandas versions, on generated rows."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskline.operators import encode, metrics
from riskline.plans import monitoring

LEVELS = st.sampled_from(["a", "b", "B", "b ", "x.y", "é", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(LEVELS, LEVELS), min_size=1, max_size=30))
def test_one_hot_matches_pandas(spark, rows):
    data = [(i, c1, c2) for i, (c1, c2) in enumerate(rows)]
    df = spark.createDataFrame(data, "sk_id_curr long, c1 string, c2 string")
    spec = encode.fit_spec(df)
    got = encode.one_hot(df, spec).orderBy("sk_id_curr").toPandas()
    pdf = pd.DataFrame(data, columns=["sk_id_curr", "c1", "c2"])
    want = pd.get_dummies(pdf, columns=["c1", "c2"], drop_first=True).astype({})
    # pandas sorts levels the same way (code point order) and drops the first.
    want_cols = [c for c in want.columns if c != "sk_id_curr"]
    assert spec.features == want_cols
    for name, col in zip(spec.features, spec.columns):
        assert list(got[col].astype(int)) == list(want[name].astype(int))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0])),
                min_size=2, max_size=60))
def test_auc_matches_pair_counting(spark, rows):
    df = spark.createDataFrame(rows, "target int, probability double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    got = metrics.roc_auc(df, rows_per_bucket=3).first()["auc"]
    if not pos or not neg:
        assert got is None
    else:
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert got == pytest.approx(want, rel=1e-12)


def test_schedule_replay_matches_single_checks(spark, sf001):
    capture_lines = monitoring.capture_table(spark, sf001)
    features, n = monitoring.newest_baseline(spark, sf001)
    replay = {r["check_time"]: r for r in monitoring.monitor_schedule_replay(spark, sf001).collect()}
    for t in sorted(replay)[:6]:
        at = t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t
        visible = capture_lines.where(F.col("file_modified") <= F.lit(at))
        single = monitoring.check_latest(visible, features, n, F.lit(at)).first()
        got = replay[t]
        assert (got["status"], got["batch"], got["rows_checked"]) == \
            (single["status"], single["batch"], single["rows_checked"])
