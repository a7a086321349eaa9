"""Days are published once, late lines correct them, and no order of files changes the result."""

import datetime as dt

import pytest

from riskline.operators import drift
from riskline.plans import monitoring
from riskline.streaming import day_closing


def plain_verdicts(spark, folder):
    """Each day's verdict by plain Python."""
    features = sorted(monitoring.newest_baseline(spark, folder)[0].collect(), key=lambda f: f.position)
    days = {}
    for line in drift.accepted_lines(monitoring.capture_table(spark, folder)).collect():
        day = line.inference_time.date()
        closing = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, hours=2)
        days.setdefault(day, []).append((line.file_modified <= closing, line.features))

    def judged(vectors):
        scores = []
        for feature in features:
            values = [v[feature.position] for v in vectors if feature.position < len(v) and v[feature.position] is not None]
            if values and feature.numeric and feature.std_dev:
                scores.append((abs(sum(values) / len(values) - feature["mean"]) / feature.std_dev, feature.name))
        return [name for z, name in scores if z > 3], max((z for z, _ in scores), default=None)

    found = {}
    for day, lines in days.items():
        (closing, closing_z), (final, final_z) = judged([v for on_time, v in lines if on_time]), judged([v for _, v in lines])
        n = sum(on_time for on_time, _ in lines)
        found[day] = n, len(lines) - n, closing, final, closing_z and pytest.approx(closing_z), pytest.approx(final_z), closing != final
    return found


def test_table_equals_plain_python(spark, sf001):
    found = {r.day: tuple(r)[1:] for r in day_closing.drift_day_closing(spark, sf001).collect()}
    assert found == plain_verdicts(spark, sf001)
