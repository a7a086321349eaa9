"""Sketches, samples, AUC intervals, calibration and growing roll-ups against plain computations."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.operators import drift, history, metrics
from riskline.plans import capture_summaries, history_refresh, layers, monitoring, training
from riskline.sources import tables
from tests import oracle


def test_rolling_quantiles(spark, sf001):
    features = {f.name: f.position for f in monitoring.newest_baseline(spark, sf001)[0].collect()}
    lines = [(r.inference_time.date(), r.features) for r in drift.accepted_lines(monitoring.capture_table(spark, sf001)).collect()]
    found = capture_summaries.capture_quantiles_weekly(spark, sf001).collect()
    assert len(found) == len({day for day, _ in lines}) * len(features)
    for row in found:
        position = features[row.feature]
        values = np.array([v[position] for day, v in lines if 0 <= (row.day - day).days < 7 and position < len(v) and v[position] is not None])
        assert row.n_values == len(values)
        for name, q in capture_summaries.QUANTILES.items():
            if len(values):
                assert row[name] in values and (values < row[name]).mean() <= q + 0.01 and (values <= row[name]).mean() >= q - 0.01
            else:
                assert row[name] is None


def test_hourly_sample(spark, sf001):
    lines = monitoring.capture_table(spark, sf001)
    whole = {r.event_id: r for r in capture_summaries.hourly_sample(lines, 2).collect()}
    requests = {r.event_id: r.event_metadata.inference_time.replace(minute=0, second=0, microsecond=0) for r in lines.where(drift.is_jsonl()).collect()
                if r.event_metadata.inference_time}
    hours = pd.Series(requests).value_counts()
    assert pd.Series([r.hour for r in whole.values()]).value_counts().to_dict() == hours.clip(upper=2).to_dict()
    assert all(r.n_requests == hours[r.hour] for r in whole.values())
    part = lines.where(F.xxhash64("event_id") % 3 == 0).union(lines.where(F.xxhash64("event_id") % 3 == 0)).repartition(7)
    kept = {r.event_id for r in capture_summaries.hourly_sample(part, 2).collect()}
    assert kept >= set(whole) & {r.event_id for r in part.select("event_id").distinct().collect()}
    assert {r.event_id for r in capture_summaries.hourly_sample(lines, 2, seed=1).collect()} != set(whole)


def plain_difference(rows):
    """By all pairs of a positive and a negative."""
    pos, neg = ([r for r in rows if r[0] == y] for y in (1, 0))

    def wins(p, n, i):
        return (p[i] > n[i]) + (p[i] == n[i]) / 2

    v = [np.mean([wins(p, n, 1) - wins(p, n, 2) for n in neg]) for p in pos]
    w = [np.mean([wins(p, n, 1) - wins(p, n, 2) for p in pos]) for n in neg]
    error = (np.var(v, ddof=1) / len(pos) + np.var(w, ddof=1) / len(neg)) ** 0.5
    first, second = (np.mean([wins(p, n, i) for p, n in itertools.product(pos, neg)]) for i in (1, 2))
    return len(rows), len(pos), first, second, first - second, error, first - second - 1.96 * error, first - second + 1.96 * error


@pytest.mark.parametrize("rows_per_bucket", [5, 100_000])
def test_auc_difference(spark, rows_per_bucket):
    rng = random.Random(8)
    rows = [(y := int(rng.random() < 0.3), rng.randint(0, 9) + y * 2.0, rng.randint(0, 5) + y * 0.5) for _ in range(150)]

    def found(rows):
        return tuple(metrics.auc_difference(spark.createDataFrame(rows, "target int, a double, b double"), "a", "b", rows_per_bucket=rows_per_bucket).first())

    assert found(rows + [(None, 1.0, 1.0), (1, None, 1.0)]) == pytest.approx(plain_difference(rows))
    assert found([(y, a**3 + 5, b) for y, a, b in rows]) == pytest.approx(plain_difference(rows))
    assert found([(1, 0.5, 0.1), (0, 0.4, 0.2), (0, 0.6, 0.3)])[2:6] == (0.5, 0.0, 0.5, None)
    assert found([(1, 0.5, 0.1)])[2:] == (None,) * 6


def test_calibration(spark, sf01):
    rows = training.calibrated_scores(spark, sf01, rounds=3).toPandas()
    parts = rows.groupby(["part", "target"]).size()
    for target in (0, 1):
        assert 0 <= parts["calibrate", target] - parts["check", target] <= 1
    ordered = rows.sort_values("probability_of_default")
    assert (ordered.calibrated_probability.diff().dropna() >= -1e-12).all() and rows.calibrated_probability.between(0, 1).all()
    for value, own in rows[rows.part == "calibrate"].groupby(rows.calibrated_probability.round(12)):
        assert own.target.mean() == pytest.approx(value)
    check = rows[rows.part == "check"]
    assert abs(check.calibrated_probability.mean() - check.target.mean()) < 0.02 < abs(check.probability_of_default.mean() - check.target.mean())
    again = training.calibrated_scores(spark, sf01, rounds=3).toPandas()
    assert sorted(again.calibrated_probability) == sorted(rows.calibrated_probability)


def test_candidate_interval_agrees_with_the_comparison(spark, sf001):
    row = training.candidate_auc_interval(spark, sf001, rounds=3).first()
    both = {r.model: r.auc for r in training.candidate_vs_serving(spark, sf001, rounds=3).collect()}
    assert (row.candidate_auc, row.serving_auc) == (both["candidate"], both["serving"]) or row.candidate_auc == pytest.approx(both["candidate"])
    assert row.better == (row.lower is not None and row.lower > 0)


def test_deliveries(spark, sf001, tmp_path):
    rows = tables.read_raw(spark, sf001, "bureau")
    parts = [rows.where(F.pmod(F.xxhash64("sk_id_bureau", "days_credit"), F.lit(3)) == i) for i in range(3)]
    base, seen, applicants = str(tmp_path / "rollup"), set(), []
    for number in (0, 1, 1, 2, 0):
        history_refresh.take_in(parts[number], number, base)
    for row in history_refresh.changes(spark, base).orderBy("delivery").collect():
        own = {r.sk_id_curr for r in parts[row.delivery].select("sk_id_curr").collect()}
        assert (row.n_rows, row.n_applicants, row.n_new) == (parts[row.delivery].count(), len(own), len(own - seen))
        seen |= own
        applicants.append(row.total_applicants)
        assert row.total_applicants == len(seen)
    assert len(applicants) == 3
    found, expected = (oracle.spark_rows(df.select(sorted(df.columns)), digits=17) for df in (history_refresh.rollup(spark, base), layers.rollup_bureau(rows)))
    assert len(found) == len(expected) and all(oracle._close(a, b, 1e-9) for a, b in zip(found, expected))


def test_rollup_of_a_subset(spark):
    whole = spark.createDataFrame([(1, 5), (2, 6)], "sk_id_curr long, n int")
    merged = history.merge_rollups(whole, spark.createDataFrame([(1, 3)], "sk_id_curr long, active int"), fill={"active": 0})
    assert sorted(map(tuple, merged.collect())) == [(1, 5, 3), (2, 6, 0)]
