"""Results last from run to run, follow their input, and depend on data and seed only."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskline.operators import encode, model
from riskline.plans import layers, monitoring, training
from riskline.sources import store

ROUNDS = 3  # enough to tell models apart


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """Copies of the smallest raw tables that a test may change."""
    def copy(name, files=1, rows=None):
        for table in ("applications", "bureau", "capture_log", "baseline_stats"):
            source = spark.read.parquet(f"{sf001}/{table}.parquet")
            source = source.where(F.col("sk_id_curr") % rows == 0) if rows and table == "applications" else source
            source.repartition(files if table != "baseline_stats" else 1).write.mode("overwrite").parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return copy


def test_changed_input_gives_a_new_result(spark, tables):
    folder = tables("changing", rows=2)
    before = training.stratified_split(spark, folder).count()
    base = store.result_path(spark, folder, "gold")
    assert len(store.versions(spark, base)) == 1
    layers.raw_to_gold_features(spark, folder), layers.silver_to_gold_features(spark, folder)
    assert len(store.versions(spark, base)) == 1
    assert tables("changing") == folder
    assert training.stratified_split(spark, folder).count() > before


def test_split_and_model_depend_on_data_and_seed_only(spark, tables):
    found = []
    for name, files in (("one", 1), ("seven", 7)):
        folder = tables(name, files)
        rows = training.train_gbt_classifier(spark, folder, rounds=ROUNDS).collect()
        found.append((sorted(tuple(r) for r in training.stratified_split(spark, folder).collect()), sorted(tuple(r) for r in rows)))
    assert found[0] == found[1]


def test_a_saved_model_is_used_again(spark, tables, monkeypatch):
    folder = tables("saved")
    gate = training.train_evaluate_gate(spark, folder, rounds=ROUNDS).first()
    assert 0 <= gate.auc <= 1 and gate.n_train + gate.n_test == layers.gold_table(spark, folder).count()
    scores = training.model_roundtrip(spark, folder, rounds=ROUNDS)
    assert scores.where("probability_before != probability_after or probability_before not between 0 and 1").isEmpty()
    monkeypatch.setattr(model, "train", None)  # from here on, fitting would fail
    scored = training.batch_score_applicants(spark, folder, rounds=ROUNDS)
    assert scored.count() == scores.count()
    assert scored.where("(probability_of_default >= 0.5) != (risk_level = 'high')").isEmpty()


def test_one_new_applicant_is_scored_without_fitting(spark, tables, monkeypatch):
    folder = tables("intake")
    training.trained_model(spark, folder, ROUNDS, 0.01)
    monkeypatch.setattr(model, "train", None)
    monkeypatch.setattr(encode, "fit_spec", None)
    raw = spark.read.parquet(f"{folder}/applications.parquet").drop("target")
    history = spark.read.parquet(f"{folder}/bureau.parquet")
    everyone = {r.sk_id_curr: r for r in training.score_new_applicants(spark, folder, raw, history, ROUNDS).collect()}
    one = raw.orderBy("sk_id_curr").limit(1)
    alone = training.score_new_applicants(spark, folder, one, history, ROUNDS).collect()
    assert alone == [everyone[alone[0].sk_id_curr]]
    strange = one.withColumn("organization_type", F.lit("never seen")).withColumn("name_income_type", F.lit("new"))
    assert training.score_new_applicants(spark, folder, strange, history, ROUNDS).first().organization_type == "Other"


def test_many_levels_and_merged_levels(spark):
    rows = [(i, int(i % 7 == 0), float(i % 31), f"level {i % 1500}" if i % 2 else "common") for i in range(6000)]
    table = spark.createDataFrame(rows, "sk_id_curr long, target int, x double, c string")
    spec = encode.fit_spec(table)
    assert len(spec.features) == 1 + 750
    fitted = model.train(encode.one_hot(table, spec), spec, rounds=1)
    assert model.score(encode.one_hot(table.limit(5), spec), fitted, spec).count() == 5
    merged = encode.fit_spec(table, rare_share=0.01)
    assert merged.features == ["x", "c_common"] and merged.kept_levels == {"c": ["common"]}
    again = encode.FeatureSpec.from_json(merged.to_json())
    unseen = spark.createDataFrame([(1, 0, 1.0, "new"), (2, 0, 1.0, "common"), (3, 0, 1.0, None)], table.schema)
    assert [r["c_common"] for r in encode.one_hot(unseen, again).orderBy("sk_id_curr").collect()] == [0, 1, 0]


def test_verdict_history_agrees_with_single_checks(spark, tables):
    folder = tables("history")
    rows = sorted(monitoring.verdict_history(spark, folder).collect())
    assert sorted(monitoring.verdict_history(spark, folder).collect()) == rows  # repeating the checks adds nothing
    times = [r.check_time for r in rows]
    assert len(set(times)) == len(times) and {t.minute + t.second for t in times} == {0}
    capture_lines = monitoring.capture_table(spark, folder)
    features, n = monitoring.newest_baseline(spark, folder)
    drifted = [r for r in rows if r.status == "drift_detected"]
    assert drifted and len({r.batch for r in drifted}) == sum(r.retraining_due for r in rows)
    for row in (rows[0], rows[-1], rows[len(rows) // 2], drifted[0]):
        visible = capture_lines.where(F.col("file_modified") <= F.lit(row.check_time))
        single = monitoring.check_latest(visible, features, n, F.lit(row.check_time)).first()
        assert (single.status, single.batch, single.rows_checked, single.violations) == (row.status, row.batch, row.rows_checked, row.violations)


def test_candidate_and_serving_model_see_the_same_applicants(spark, sf001):
    rows = {r.model: r for r in training.candidate_vs_serving(spark, sf001, rounds=ROUNDS).collect()}
    assert set(rows) == {"candidate", "serving"}
    assert rows["candidate"][1:3] == rows["serving"][1:3] and rows["serving"].n_applicants > 10
    assert all(r.passed == (r.auc is not None and r.auc >= 0.7) for r in rows.values())


def test_white_space_around_tokens(spark):
    from riskline.functions import vectors
    row = spark.createDataFrame([("1,\t2\n, nan\r",)], "d string").select(
        vectors.rejection_reason("d").alias("reason"), vectors.parse_vector("d").alias("values")).first()
    assert row.reason is None and row["values"] == [1.0, 2.0, None]


def test_results_of_other_code_are_not_found(spark, sf001, tmp_path, monkeypatch):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b.py").write_text("x = 1")
    before = store.source_digest(tmp_path)
    (tmp_path / "a" / "b.py").write_text("x = 2")
    assert store.source_digest(tmp_path) != before
    path = store.result_path(spark, sf001, "gold")
    assert store.result_path(spark, sf001, "gold") == path
    monkeypatch.setattr(store, "code_state", lambda: "other")
    assert store.result_path(spark, sf001, "gold") != path


def test_verdicts_of_a_replaced_log(spark, tables):
    folder = tables("replaced")
    before = monitoring.verdict_history(spark, folder).count()
    assert tables("replaced", files=3) == folder  # the same lines in other files
    times = [r.check_time for r in monitoring.verdict_history(spark, folder).collect()]
    assert len(times) == len(set(times)) == before


def test_inputs_are_listed_once_per_job(spark, tables, monkeypatch):
    folder, listed, state = tables("listed"), [], store.table_state
    monkeypatch.setattr(store, "table_state", lambda session, path: listed.append(path) or state(session, path))
    training.train_evaluate_gate(spark, folder, rounds=2)
    assert sorted(listed) == sorted(f"{folder}/{name}.parquet" for name in store.MODEL_INPUTS)
