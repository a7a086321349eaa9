"""Preparation, scoring and capture jobs against plain pandas over the same small tables."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline import config
from riskline.plans import layers, monitoring, profiling, training

ROUNDS = 3


@pytest.fixture(scope="module")
def gold(spark, sf001):
    return layers.gold_table(spark, sf001).toPandas()


def lower_median(values):
    values = values.dropna().sort_values()
    return values.iloc[(len(values) - 1) // 2]


def vocabulary(gold):
    texts = [c for c in gold.columns if isinstance(gold[c].dropna().iloc[0], str)]
    return {c: sorted(gold[c].dropna().unique(), key=str.encode)[1:] for c in texts}


def test_roles_and_vocabulary(spark, sf001, gold):
    roles = {r.column: (r.position, r.role) for r in training.feature_roles(spark, sf001).collect()}
    texts = vocabulary(gold)
    assert roles == {c: (i, {config.KEY: "key", config.LABEL: "label"}.get(c, "categorical" if c in texts else "numeric"))
                     for i, c in enumerate(gold.columns)}
    rows = training.one_hot_vocabulary(spark, sf001).collect()
    assert [(r.column, r.level, r.dummy) for r in rows] == [(c, lv, f"{c}_{lv}") for c, levels in texts.items() for lv in levels]


def test_encoded_rows(spark, sf001, gold):
    plain = training.one_hot_encoding(spark, sf001).toPandas()
    filled = training.apply_feature_spec(spark, sf001).toPandas()
    spec = {r.feature: r for r in training.fit_feature_spec(spark, sf001).collect()}
    assert len(plain) == len(filled) == len(gold) and not filled.isna().any().any()
    for column, levels in vocabulary(gold).items():
        for position, level in enumerate(levels):
            name = f"{column}_{level}"
            matches = [c for c in plain.columns if c == name or c.startswith(f"{name}~")]
            assert plain[matches[0]].sum() == (gold[column] == level).sum()
    for column in ("ext_source_1", "amt_annuity", "days_birth"):
        values = gold[column].astype(float)
        assert spec[column].fill_value == lower_median(values)
        assert sorted(filled[column]) == sorted(values.fillna(lower_median(values)))


@pytest.mark.parametrize("job", [training.prepare_training_data, training.prepare_with_train_only_fit])
def test_prepared_split(spark, sf001, gold, job):
    rows = job(spark, sf001).toPandas()
    assert sorted(rows[config.KEY]) == sorted(gold[config.KEY])
    tests = rows[rows.split == "test"]
    assert len(tests) == -(-len(rows) // 5)
    for label, n in rows[config.LABEL].value_counts().items():
        assert abs((tests[config.LABEL] == label).sum() - len(tests) * n / len(rows)) < 1


def test_matrices_read_back(spark, sf001):
    back = training.training_matrix_export(spark, sf001)
    prepared, spec = training.prepare(spark, sf001)
    assert back.columns == [spec.label, *spec.columns, "split"]
    sums = [F.round(F.sum(F.col(f"`{c}`").cast("double")), 3).alias(f"s{i}") for i, c in enumerate([spec.label, *spec.columns])]
    assert back.groupBy("split").agg(*sums).exceptAll(prepared.groupBy("split").agg(*sums)).isEmpty()


def test_approximate_medians(spark, sf001):
    values = spark.read.parquet(f"{sf001}/applications.parquet").toPandas()
    for row in profiling.column_medians_approx(spark, sf001).collect():
        column = values[row.column].dropna()
        if len(column):
            below, up_to = (column < row["median"]).mean(), (column <= row["median"]).mean()
            assert (column == row["median"]).any() and below <= 0.51 + 1 / len(column) and up_to >= 0.49 - 1 / len(column)


def test_request_formats(spark, sf001):
    rows = monitoring.request_payload_format(spark, sf001).collect()
    accepted = {r.event_id: r.features for r in monitoring.capture_ingest(spark, sf001).collect()}



    for row in rows:
        assert json.loads(row.body)["features"] == accepted[row.event_id]
        assert [None if t == "nan" else float(t) for t in row.csv.split(",")] == accepted[row.event_id]
