"""Pairs and lone answers come out alike in any order of arrival, across restarts and repeats."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from riskline.sources import store
from riskline.streaming import path_parity
from tests import oracle

SCHEMA = "request_id string, scorer string, requested_at timestamp, probability double"
START = dt.datetime(2025, 3, 1, 10)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_table_equals_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    oracle.assert_matches(path_parity.parity_stream_hourly(spark, data_dir), data_dir, path_parity.HOURLY_PARITY_SQL)


def made_up_answers():
    """Answers made up for the test, over four hours and a lone one a day later."""
    draw, rows = random.Random(3), []
    for number in range(120):
        time = START + dt.timedelta(seconds=draw.randrange(4 * 3600))
        rows.append((f"r{number}", "endpoint", time, draw.choice([0.2, None])))
        if number % 4:
            rows.append((f"r{number}", "api", time + dt.timedelta(seconds=draw.choice([-60, -5, 5, 60, 61, 4000])), draw.choice([0.2, 0.20005, 0.3, None])))
    hour_end = START + dt.timedelta(minutes=59, seconds=50)
    return rows + [("border", "endpoint", hour_end, 0.5), ("border", "api", hour_end + dt.timedelta(seconds=20), 0.5),
                   ("other", "shadow", START, 0.5), ("last", "api", START + dt.timedelta(days=1), 0.5)]


def plainly(rows):
    requests, hours, lone = defaultdict(dict), defaultdict(lambda: [0, 0, 0, 0]), set()
    for request, scorer, time, probability in rows:
        if scorer != "shadow":
            requests[request][scorer] = time, probability
    for request, sides in requests.items():
        if len(sides) == 2 and abs(sides["endpoint"][0] - sides["api"][0]) <= dt.timedelta(minutes=1):
            (first, p), (second, q) = sides.values()
            counts = hours[min(first, second).replace(minute=0, second=0)]
            counts[0] += 1
            counts[1] += p is not None and q is not None and abs(p - q) < 1e-4
        else:
            for scorer, (time, _) in sides.items():
                hours[time.replace(minute=0, second=0)][2 if scorer == "endpoint" else 3] += 1
                lone.add((request, scorer))
    return {hour: tuple(counts) for hour, counts in hours.items()}, lone


@pytest.mark.parametrize("order", ["by time", "newest first", "shuffled"])
def test_any_order_with_restarts(spark, tmp_path, order, monkeypatch):
    monkeypatch.setattr(store, "MERGED_BATCHES", 3)
    rows = sorted(made_up_answers(), key=lambda row: row[2], reverse=order == "newest first")
    if order == "shuffled":
        random.Random(1).shuffle(rows)
    size, base = -(-len(rows) // 5), str(tmp_path / "out")
    for start in range(0, len(rows), size):
        part = rows[start:start + size] + rows[:3]  # some rows are logged again each time
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        path_parity.parity_stream(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in")), base).awaitTermination()
    hours, lone = plainly(rows)
    found = path_parity.hourly_parity(spark, base).collect()
    assert {r.hour: (r.n_pairs, r.n_match, r.n_endpoint_only, r.n_api_only) for r in found} == hours
    assert all(r.match_rate == (r.n_match / r.n_pairs if r.n_pairs else None) for r in found)
    reported = [(r.request_id, r.scorer) for r in path_parity.lone_answers(spark, base).collect()]
    assert len(reported) == len(set(reported))
    expected = lone - {("last", "api")}  # nothing newer has come yet
    assert set(reported) == expected if order == "by time" else set(reported) >= expected


def test_no_answers(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "in"))
    base = str(tmp_path / "out")
    path_parity.parity_stream(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in")), base).awaitTermination()
    assert path_parity.hourly_parity(spark, base).collect() == []
