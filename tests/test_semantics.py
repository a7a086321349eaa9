"""Edge cases of each rule, on small rows built here (all values are made up)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import config
from riskline.functions import vectors
from riskline.operators import clean, drift, encode, history, metrics, profile, split
from riskline.plans import monitoring
from riskline.sources import baseline

UTC = dt.timezone.utc


def test_flag_then_fill_median(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None, float("nan")])],
                               "id int, x double")
    exact = clean.exact_lower_medians(df, ["x"]).first()
    assert exact["median"] == 2.0 and exact["n_values"] == 4
    flagged = clean.flag_missing(df, ["x"])
    filled = clean.impute_median(flagged, ["x"]).orderBy("id").collect()
    assert [r["x_missing"] for r in filled] == [0, 0, 0, 0, 1, 1]
    m = filled[4]["x"]
    assert m in (1.0, 2.0, 3.0, 4.0) and filled[5]["x"] == m


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, x double")
    out = clean.impute_median(clean.flag_missing(df, ["x"]), ["x"]).collect()
    assert all(r["x"] is None and r["x_missing"] == 1 for r in out)
    assert clean.exact_lower_medians(df, ["x"]).first()["median"] is None


def test_exact_median_with_many_passes(spark):
    # Enough rows to force histogram passes (final_rows is set low).
    values = [float((i * 7919) % 1000) for i in range(5000)] + [float(10 ** 9)] * 10
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = clean.exact_lower_medians(df, ["x"], buckets=8, final_rows=50).first()["median"]
    want = sorted(values)[math.ceil(len(values) / 2) - 1]
    assert got == want


def test_history_flags(spark):
    apps = spark.createDataFrame([(1, 0), (2, 1)], "sk_id_curr long, target int")
    # Applicant 2's only credit has no id; applicant 1 has none.
    bureau = spark.createDataFrame([(2, None, "Active", 0, 10.0, None, 0.0, 0)],
                                   "sk_id_curr long, sk_id_bureau long, credit_active string, credit_day_overdue int, "
                                   "amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_overdue double, "
                                   "cnt_credit_prolong int")
    gold = history.attach_history(apps, history.rollup_history(bureau), fill_cols=config.HISTORY_COLUMNS)
    rows = {r["sk_id_curr"]: r for r in gold.collect()}
    assert rows[1]["bureau_credit_count"] == 0 and rows[1][config.HISTORY_MISSING] == 1
    assert rows[2]["bureau_credit_count"] == 0 and rows[2][config.HISTORY_MISSING] == 0
    assert rows[2]["bureau_credit_sum_debt"] == 0.0


def test_rare_levels(spark):
    rows = [("common",)] * 197 + [("twice",)] * 2 + [("once",)]
    df = spark.createDataFrame(rows, "org string")
    out = {r["org"] for r in profile.group_rare(df, "org").collect()}
    assert out == {"common", "twice", "Other"}


def test_one_hot_levels(spark):
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a")], "sk_id_curr long, c string")
    spec = encode.fit_spec(df)
    assert spec.features == ["c_a", "c_b"]
    enc = {r["sk_id_curr"]: (r["c_a"], r["c_b"]) for r in encode.one_hot(df, spec).collect()}
    assert enc == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (1, 0)}


def test_case_only_names_get_distinct_columns(spark):
    df = spark.createDataFrame([(1, "x"), (2, "Bank"), (3, "bank")], "sk_id_curr long, c string")
    spec = encode.fit_spec(df)
    assert len(set(n.lower() for n in spec.columns)) == len(spec.columns)


@pytest.mark.parametrize("parts", [1, 7, 13])
def test_split_sizes_under_any_partitioning(spark, parts):
    rows = [(i, 0) for i in range(90)] + [(100 + i, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int").repartition(parts)
    out = split.stratified_split(df, row_id=None)
    counts = {(r["target"], r["split"]): r["count"] for r in out.groupBy("target", "split").count().collect()}
    assert counts[(0, "test")] == 18 and counts[(1, "test")] == 2
    again = split.stratified_split(df.repartition(3), row_id=None)
    assert sorted(r["sk_id_curr"] for r in out.where("split = 'test'").collect()) == \
        sorted(r["sk_id_curr"] for r in again.where("split = 'test'").collect())


def test_split_quota_remainders(spark):
    def quotas(counts, test_size):
        table = spark.createDataFrame(list(counts.items()), "target int, n long")
        return {r["target"]: r["_quota"] for r in split.test_quotas(table, "target", test_size).collect()}

    assert quotas({0: 2772, 1: 238}, 0.2) == {0: 554, 1: 48}
    assert quotas({0: 5, 1: 5}, 0.25) == {0: 2, 1: 1}
    many = quotas({i: 10**12 + i for i in range(12_000)}, 0.2)
    assert sum(many.values()) == -(-sum(10**12 + i for i in range(12_000)) // 5)


def test_threshold_and_gate_boundaries(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,)], "probability double")
    out = metrics.classify(df).collect()
    assert [r["risk_level"] for r in out] == ["high", "low"]
    gate = metrics.quality_gate(spark.createDataFrame([(0.70,), (None,)], "auc double")).collect()
    assert gate[0]["passed"] and gate[0]["status"] == config.PASSED_STATUS
    assert not gate[1]["passed"] and gate[1]["status"] == config.REJECTED_STATUS


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.5), (0, 0.5), (1, 0.9)], "target int, probability double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.4)], "target int, probability double")
    assert metrics.roc_auc(one_class).first()["auc"] is None


def test_auc_against_pair_counting(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)] + [(0, 0.5), (1, 0.5)]
    df = spark.createDataFrame(rows, "target int, probability double").repartition(5)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, rows_per_bucket=20).first()["auc"] == pytest.approx(want, rel=1e-12)


def test_precision_without_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "target int, prediction int")
    r = metrics.precision_recall(df).first()
    assert r["precision"] == 0.0 and r["recall"] == 0.0


def _features(spark, std=2.0):
    return spark.createDataFrame([(0, "f", "Fractional", True, 10.0, std, 0, 0.0)],
                                 "position int, name string, inferred_type string, numeric boolean, mean double, "
                                 "std_dev double, num_missing long, min double")


def test_z_boundary_and_zero_deviation(spark):
    means = spark.createDataFrame([("a", 0, "f", 1, 16.0), ("b", 0, "f", 1, 16.2)],
                                  "capture_file string, position int, feature string, n_values long, mean double")
    out = {r["capture_file"]: r["drifted"] for r in drift.mean_drift(means, _features(spark)).collect()}
    assert out == {"a": False, "b": True}
    assert drift.mean_drift(means, _features(spark, std=0.0)).count() == 0


def _capture_rows(spark, files):
    """Capture lines of invented requests: (file, modified, event id, data)."""
    rows = []
    for name, modified, event, data in files:
        rows.append((event, name, modified, (event, modified), (("text/csv", "INPUT", data, "CSV"),
                                                                 ("text/csv", "OUTPUT", "0.5", "CSV")), "0"))
    from riskline.sources import schemas
    return spark.createDataFrame(rows, schemas.CAPTURE_LOG)


def test_freshness_boundary(spark):
    t0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)
    cap = _capture_rows(spark, [("x/2025/03/01/10/a.jsonl", t0 - dt.timedelta(hours=2), "e1", "1,2")])
    feats = _features(spark)
    ok = monitoring.check_latest(cap, feats, 1, F.lit(t0)).first()
    assert ok["status"] in ("ok", "drift_detected") and ok["rows_checked"] == 1
    late = monitoring.check_latest(cap, feats, 1, F.lit(t0 + dt.timedelta(seconds=1))).first()
    assert late["status"] == "no_data" and late["batch"] is None
    none = monitoring.check_latest(cap.limit(0), feats, 1, F.lit(t0)).first()
    assert none["status"] == "no_data"


def test_vector_parsing_and_reasons(spark):
    # Request payloads invented for the test, including malformed ones.
    df = spark.createDataFrame([("1,nan,3",), ("1,x,3",), ("",), (None,), (" 2 , 1e3,-.5",)], "d string")
    out = df.select(vectors.parse_vector("d").alias("v"), vectors.rejection_reason("d").alias("r"),
                    vectors.parse_values("d").alias("raw")).collect()
    assert out[0]["v"] == [1.0, None, 3.0] and out[0]["r"] is None
    assert out[1]["r"] == vectors.BAD_TOKEN and out[1]["raw"] == [1.0, None, 3.0]
    assert out[2]["r"] == vectors.EMPTY_DATA and out[2]["raw"] == [None]
    assert out[3]["r"] == vectors.NULL_DATA and out[3]["raw"] is None
    assert out[4]["v"] == [2.0, 1000.0, -0.5] and out[4]["r"] is None
    assert math.isnan(df.select(vectors.parse_values("d").alias("raw")).first()["raw"][1])


def test_payload_round_trip(spark):
    df = spark.createDataFrame([([1.5, None, -2e-7, 3.0],)], "v array<double>")
    row = df.select(vectors.format_csv("v").alias("csv"), vectors.format_json("v").alias("body")).first()
    assert row["csv"].split(",")[1] == "nan" and len(row["csv"].split(",")) == 4
    back = spark.createDataFrame([(row["csv"],)], "d string").select(vectors.parse_vector("d").alias("v")).first()["v"]
    assert back == [1.5, None, -2e-7, 3.0]
    assert '"features":[1.5,null,' in row["body"]


def test_constraint_kinds(spark):
    feats = spark.createDataFrame(
        [(0, "a", "Integral", True, 1.0, 1.0, 0, 0.0), (1, "b", "String", False, None, None, None, None)],
        "position int, name string, inferred_type string, numeric boolean, mean double, std_dev double, "
        "num_missing long, min double")
    acc = spark.createDataFrame([("f", [-1.0]), ("f", [None, 2.0, 3.0])], "capture_file string, features array<double>")
    got = {(r["kind"], r["position"]): r["n_lines"] for r in drift.check_constraints(acc, feats, 2).collect()}
    assert got == {("negative", 0): 1, ("missing_column", 1): 1, ("completeness", 0): 1, ("extra_column", 2): 1}


def test_baseline_document_round_trip(spark, tmp_path):
    prof = spark.createDataFrame(
        [(1, "b", "Fractional", 3, 0, 2.0, 0.5, 1.0, 3.0), (0, "a", "String", 3, 0, None, None, None, None)],
        "position int, name string, inferred_type string, num_present long, num_missing long, mean double, "
        "std_dev double, min double, max double")
    path = str(tmp_path / "stats")
    baseline.write_baseline(prof, path, "b1", "2025-01-01 00:00:00")
    entries = baseline.feature_list(baseline.read_baseline(spark, path)).orderBy("position").collect()
    assert [e["name"] for e in entries] == ["a", "b"] and not entries[0]["numeric"] and entries[1]["mean"] == 2.0


def test_exact_imputation_mode(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    filled = clean.impute_median(df, ["x"], rel_error=0).collect()
    assert filled[-1]["x"] == 2.0


def test_validate_vectors_width(spark):
    # Request payloads invented for the test.
    df = spark.createDataFrame([("1,2",), ("1,2,3",), ("a,b",)], "d string")
    valid, rejected = drift.validate_vectors(df, "d", width=2)
    assert [r["values"] for r in valid.collect()] == [[1.0, 2.0]]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_token", "wrong_width"]


def test_parity_and_latency_operators(spark):
    paired = spark.createDataFrame([(0.1, 0.10001), (0.2, 0.3), (None, 0.3)], "a double, b double")
    marked, summary = metrics.prediction_parity(paired, "a", "b")
    assert [r["match"] for r in marked.collect()] == [True, False, False]
    assert summary.first()["n_match"] == 1
    log = spark.createDataFrame([("endpoint", 100.0), ("endpoint", 200.0), ("api", 600.0)], "scorer string, latency_ms double")
    got = {r["scorer"]: r["mean_latency_ms"] for r in metrics.latency_summary(log).collect()}
    assert got == {"endpoint": 150.0, "api": 600.0}


def test_plain_vectors_are_read_like_any_other(spark):
    """Invented vectors: a cast reads those of plain numbers, and finds the same bad tokens as the patterns do."""
    texts = ["1,2.5,nan", "1.,.5,-0,+3e2,1E-3", "1e400", "1,,2", ",", ".", "+nan", "1e", "naN", "", " 1", "1d", "inf", "0x1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(
        "d", vectors.plain_values("d").alias("plain"), vectors.rejection_reason("d").alias("reason"), vectors.parse_values("d").alias("values")).collect()
    read = {r.d: r for r in rows if r.plain is not None}
    assert set(read) == set(texts[:8]) | {""}
    for r in read.values():
        assert (None in r.plain) == (r.reason is not None)
        assert str(r.plain) == str(r["values"])


def test_fill_values_of_any_size_reach_the_model(spark):
    fills = {"a.b": 1e-300, "c": -0.1 - 0.2, "d": math.inf, "e": 7.0}
    spec = encode.FeatureSpec("id", "y", list(fills), [], {}, fills)
    rows = spark.createDataFrame([(None, None, None, None), (math.nan, math.nan, math.nan, 3), (1.5, -2.0, math.inf, 0)], "`a.b` double, c float, d double, e int")
    found = [tuple(r) for r in rows.select(*encode.model_columns(spec)).collect()]
    assert found == [tuple(fills.values()), (*list(fills.values())[:3], 3.0), (1.5, -2.0, math.inf, 0.0)]


def test_median_passes_leave_out_columns_that_are_settled(spark):
    """Made-up columns: one of two values is settled after the first pass, the other needs the final ranking."""
    rows = spark.range(2001).select((F.col("id") % 2).alias("flag"), ((F.col("id") * 7919) % 2001).alias("spread"), F.lit(None).cast("double").alias("none"))
    found = {r["column"]: (r["n_values"], r["median"]) for r in clean.exact_lower_medians(rows, rows.columns, buckets=4, final_rows=50).collect()}
    assert found == {"flag": (2001, 0.0), "spread": (2001, 1000.0), "none": (0, None)}
