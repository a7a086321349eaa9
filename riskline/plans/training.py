"""Preparation, training, evaluation and scoring jobs on the gold feature table.

``prepare`` fits the feature spec, splits the gold rows 80/20 by class with exact
sizes, and writes the prepared table (keys, label, split and encoded features) once;
training, matrix export and evaluation read that table instead of recomputing it.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.operators import clean, encode, metrics, model, split
from riskline.operators.order import numbered
from riskline.plans import layers
from riskline.session import checkpointed, work_path
from riskline.functions import vectors
from riskline.sources import capture, matrix, report, store, tables


def _gold(spark: SparkSession, data_dir: str, row_id: bool = False) -> DataFrame:
    return layers.gold_table(spark, data_dir, with_row_id=row_id)


# Boosting rounds, and the share of rows below which a category level is merged (0: never).
ROUNDS, RARE_SHARE = config.GBT_ROUNDS, 0.0


# --- roles, vocabulary and spec ----------------------------------------------------------

def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold column's role for encoding and training."""
    roles = encode.feature_roles(_gold(spark, data_dir).schema)
    return spark.createDataFrame(roles, "column string, position int, role string")


def _variant(train_only_fit: bool = False, rare_share: float = RARE_SHARE) -> str:
    return ("train_only_fit" if train_only_fit else "all_rows") + (f"_rare_{rare_share:g}" if rare_share else "")


def _store_spec(spark: SparkSession, data_dir: str, variant: str, fit) -> encode.FeatureSpec:
    """The spec of this input as a run has stored it; fitted and stored if none has."""
    base = store.result_path(spark, data_dir, "spec", variant)
    if not store.versions(spark, base):
        encode.save_spec(spark, fit(), store.new_version(base))
    return encode.load_spec(spark, store.versions(spark, base)[-1])


def _stored_spec(spark: SparkSession, data_dir: str, rare_share: float = RARE_SHARE) -> encode.FeatureSpec:
    return _store_spec(spark, data_dir, _variant(rare_share=rare_share),
                       lambda: encode.fit_spec(_gold(spark, data_dir), rare_share=rare_share))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the gold table's categorical columns, first level of each dropped."""
    spec = encode.fit_spec(_gold(spark, data_dir), with_fills=False)
    return encode.vocabulary_table(spark, spec)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with each categorical column replaced by its dummies."""
    gold = _gold(spark, data_dir)
    return encode.one_hot(gold, encode.fit_spec(gold, with_fills=False))


def fit_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature spec on all gold rows, persist it, and list it."""
    return encode.spec_table(spark, _stored_spec(spark, data_dir))


def apply_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode rows with the stored spec: training columns in training order, filled."""
    spec = _stored_spec(spark, data_dir)
    gold = _gold(spark, data_dir)
    encoded = encode.one_hot(gold, spec, keep=(spec.key,))
    return encoded.select(spec.key, *encode.model_columns(spec))


# --- split and preparation ---------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows split 80/20 with exact per-class test counts."""
    gold = _gold(spark, data_dir, row_id=True)
    return split.stratified_split(gold).select(config.KEY, config.LABEL, "split")


@store.lists_inputs_once
def prepare(spark: SparkSession, data_dir: str, train_only_fit: bool = False,
            rare_share: float = RARE_SHARE) -> tuple[DataFrame, encode.FeatureSpec]:
    """Encode and split the gold rows; write the prepared table, the spec and the
    label-first train and test matrices. Returns the prepared table and the spec.

    ``rare_share`` merges category levels held by a smaller share of rows before encoding.
    """
    variant = _variant(train_only_fit, rare_share)
    if not train_only_fit:
        spec = _stored_spec(spark, data_dir, rare_share)
        assigned = lambda: split.stratified_split(_gold(spark, data_dir, row_id=True))
    else:
        # Split the raw rows first, then fit the cleaning medians and the spec on the
        # training rows only, so no test row shapes the encoding.
        def cleaned() -> DataFrame:
            raw = split.stratified_split(tables.read_raw_with_row_id(spark, data_dir, "applications"))
            medians = clean.median_values(raw.where(F.col("split") == "train"), config.MEDIAN_IMPUTED)
            rollup = layers.rollup_bureau(tables.read_raw(spark, data_dir, "bureau"))
            return layers.to_gold(layers.clean_applications(raw, medians=medians), rollup)

        assigned = lambda: store.stored_table(spark, store.result_path(spark, data_dir, "assigned", variant), cleaned)
        spec = _store_spec(spark, data_dir, variant, lambda: encode.fit_spec(
            assigned().where(F.col("split") == "train").drop("split"), rare_share=rare_share))
    prepared = store.stored_table(spark, store.result_path(spark, data_dir, "prepared", variant), lambda: encode.one_hot(
        assigned(), spec, keep=(spec.key, spec.label, "split", "_row_id")))
    for part in ("train", "test"):
        base = store.result_path(spark, data_dir, "matrices", variant, part)
        if not store.versions(spark, base):
            matrix.write_matrix(prepared.where(F.col("split") == part), store.new_version(base), spec.label, spec.columns)
    return prepared, spec


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and split the gold table; write matrices and the spec."""
    prepared, spec = prepare(spark, data_dir)
    return prepared.select(spec.key, spec.label, "split")


def prepare_with_train_only_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation whose medians and vocabularies come from training rows only."""
    prepared, spec = prepare(spark, data_dir, train_only_fit=True)
    return prepared.select(spec.key, spec.label, "split")


def training_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write label-first headerless matrices and read them back under feature names."""
    _, spec = prepare(spark, data_dir)
    parts = []
    for part in ("train", "test"):
        back = matrix.read_matrix(spark, store.versions(
            spark, store.result_path(spark, data_dir, "matrices", _variant(), part))[-1], spec.label, spec.columns)
        parts.append(back.withColumn("split", F.lit(part)))
    return tables.union_parts(parts)


# --- training, evaluation and the gate -----------------------------------------------------

def model_base(spark: SparkSession, data_dir: str, name: str, rounds: int = ROUNDS, rare_share: float = RARE_SHARE) -> str:
    """Where the versions of a model lie that was trained on the present input."""
    return store.result_path(spark, data_dir, "models", f"{name}_{rounds}_{_variant(rare_share=rare_share)}")


@store.lists_inputs_once
def _train(spark: SparkSession, data_dir: str, name: str = "candidate", force: bool = False,
           rounds: int = ROUNDS, rare_share: float = RARE_SHARE) -> tuple[DataFrame, encode.FeatureSpec, object]:
    """Prepare and fit the model ``name`` and save it. If any run has saved it for the present
    input, it is loaded instead, unless ``force`` asks for a new fit."""
    base = model_base(spark, data_dir, name, rounds, rare_share)
    saved = store.versions(spark, base, model.COMPLETE)
    prepared, spec = prepare(spark, data_dir, rare_share=rare_share)
    if saved and not force:
        fitted, spec, _ = model.load_model(spark, saved[-1])
        return prepared, spec, fitted
    fitted = model.train(prepared.where(F.col("split") == "train"), spec, rounds=rounds)
    model.save_model(spark, fitted, spec, store.new_version(base))
    return prepared, spec, fitted


@store.lists_inputs_once
def trained_model(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, rare_share: float = RARE_SHARE):
    """The saved candidate model of this input with its spec and inputs (trained on first use)."""
    base = model_base(spark, data_dir, "candidate", rounds, rare_share)
    if not store.versions(spark, base, model.COMPLETE):
        _train(spark, data_dir, rounds=rounds, rare_share=rare_share)
    return model.load_model(spark, store.versions(spark, base, model.COMPLETE)[-1])


def train_gbt_classifier(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit the class-weighted boosted trees on the training rows; score those rows."""
    prepared, spec, fitted = _train(spark, data_dir, rounds=rounds)
    train_rows = prepared.where(F.col("split") == "train")
    return model.score(train_rows, fitted, spec, output="probability", keep=(spec.key, spec.label))


@store.lists_inputs_once
def train_evaluate_gate(spark: SparkSession, data_dir: str, model_name: str = "candidate",
                        retrain: bool = False, rounds: int = ROUNDS) -> DataFrame:
    """Prepare, train, score the hold-out, compute AUC, precision and recall, and gate.
    The evaluation report is written; the model is registered only if it passes. With
    ``retrain`` a new model is fitted even if this run already has one."""
    prepared, spec, fitted = _train(spark, data_dir, model_name, retrain, rounds)
    test_rows = prepared.where(F.col("split") == "test")
    scored_path = work_path(spark, data_dir, "scores", "holdout")
    tables.write_table(model.score(test_rows, fitted, spec, output="probability", keep=(spec.label,)), scored_path,
                       mode="overwrite")
    scored = tables.read_table(spark, scored_path)
    report_path = work_path(spark, data_dir, "reports", "holdout_evaluation")
    report.write_report(metrics.evaluation_report(scored), report_path, mode="overwrite")
    # The gate reads AUC back from the written report by field path, as a gate step does.
    auc = report.read_metric(spark, report_path).first()["value"]
    summary = metrics.summary_metrics(scored).first()
    counts = prepared.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                          F.count_if(F.col("split") == "test").alias("n_test")).first()
    out = spark.createDataFrame(
        [(auc, summary["precision"], summary["recall"], counts["n_train"], counts["n_test"])],
        "auc double, precision double, recall double, n_train bigint, n_test bigint")
    gated = metrics.quality_gate(out)
    if gated.first()["passed"]:
        model.save_model(spark, fitted, spec, store.new_version(model_base(spark, data_dir, "registered", rounds)))
    return gated


def _scored_by_both(spark: SparkSession, data_dir: str, rounds: int) -> DataFrame:
    """Held-out applicants that the service has scored: key, label, ``candidate`` and ``serving``
    (its latest answer)."""
    prepared, spec, fitted = _train(spark, data_dir, rounds=rounds)
    # Copies of an applicant's row may lie on both sides of the split; then it is not held out.
    held_out = prepared.groupBy(spec.key).agg(F.every(F.col("split") == "test").alias("held_out")).where("held_out").select(spec.key)
    candidate = model.score(prepared.join(held_out, spec.key, "left_semi"), fitted, spec, output="candidate", keep=(spec.key, spec.label)).groupBy(
        spec.key).agg(F.first(spec.label).alias(spec.label), F.first("candidate").alias("candidate"))
    serving = tables.read_raw(spark, data_dir, "prediction_log").where(
        (F.col("scorer") == config.ENDPOINT) & (F.col("http_status") == 200) & F.col("probability").isNotNull()).groupBy(spec.key).agg(
        F.max_by("probability", F.struct("requested_at", "request_id")).alias("serving"))
    return candidate.join(serving, spec.key)


def candidate_vs_serving(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Compare the candidate with the model in service on the same held-out applicants."""
    scores = _scored_by_both(spark, data_dir, rounds).select(config.LABEL, F.explode(F.create_map(
        F.lit("candidate"), "candidate", F.lit("serving"), "serving")).alias("model", "probability"))
    auc = metrics.roc_auc(scores, by=("model",))
    hits = metrics.precision_recall(metrics.classify(scores), by=("model",))
    return auc.join(hits, "model").select(
        "model", F.col("n_rows").alias("n_applicants"), "positives", "auc", "precision", "recall",
        F.coalesce(F.col("auc") >= config.MIN_AUC, F.lit(False)).alias("passed"))


def candidate_auc_interval(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Whether the candidate ranks the same held-out applicants better than the model in service,
    or only seems to by chance: the difference of their AUCs with a 95 % interval."""
    found = metrics.auc_difference(checkpointed(_scored_by_both(spark, data_dir, rounds)), "candidate", "serving")
    return found.select(F.col("n_rows").alias("n_applicants"), "positives", F.col("first_auc").alias("candidate_auc"), F.col("second_auc").alias("serving_auc"),
                        F.col("difference").alias("auc_difference"), "std_error", "lower", "upper", F.coalesce(F.col("lower") > 0, F.lit(False)).alias("better"))


def _calibration_parts(prepared: DataFrame, spec: encode.FeatureSpec) -> DataFrame:
    """Prepared rows with ``part``: test rows are dealt within their class, by turns in the order of
    their identity, to ``calibrate`` and ``check``."""
    test = numbered(prepared.where("split = 'test'"), spec.label, "_row_id")
    starts = test.groupBy(spec.label).agg(F.min("at").alias("_start"))
    turn = (F.col("at") - F.col("_start")) % 2
    dealt = test.join(F.broadcast(starts), spec.label).withColumn("part", F.when(turn == 0, "calibrate").otherwise("check")).drop("at", "_start")
    return dealt.unionByName(prepared.where("split = 'train'").withColumn("part", F.lit("train")))


@store.lists_inputs_once
def calibrated_scores(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Scores as real default rates. Class weights raise the model's scores; half of the held-out
    rows tell which rate stands behind each score, and the other half can check it.

    The calibration, a rising step function with straight lines between its steps, is saved for
    the model and loaded again like the model itself.
    """
    prepared, spec, fitted = _train(spark, data_dir, rounds=rounds)
    rows = _calibration_parts(prepared, spec)
    scored = checkpointed(model.score(rows, fitted, spec, keep=(spec.key, spec.label, "part")))
    base = f"{store.versions(spark, model_base(spark, data_dir, 'candidate', rounds), model.COMPLETE)[-1]}/calibration"
    if not store.versions(spark, base, "data/_SUCCESS"):
        steps = scored.where("part = 'calibrate'").groupBy("probability_of_default").agg(
            F.avg(spec.label).alias("rate"), F.count("*").cast("double").alias("n"))
        IsotonicRegression(featuresCol="probability_of_default", labelCol="rate", weightCol="n").fit(steps).write().save(store.new_version(base))
    calibration = IsotonicRegressionModel.load(store.versions(spark, base, "data/_SUCCESS")[-1])
    return calibration.setPredictionCol("calibrated_probability").transform(scored).select(
        spec.key, spec.label, "part", "probability_of_default", "calibrated_probability")


# --- scoring --------------------------------------------------------------------------------

@store.lists_inputs_once
def batch_score_applicants(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Score every gold applicant with the saved model, add a risk level, and append the
    input vectors and outputs to the capture store."""
    fitted, spec, names = trained_model(spark, data_dir, rounds)
    gold = _gold(spark, data_dir, row_id=True)
    encoded = encode.one_hot(gold, spec, keep=(spec.key, "_row_id"))
    scored_path = work_path(spark, data_dir, "scores", "applicants")
    tables.write_table(model.score(encoded, fitted, spec, names, keep=(spec.key, "_row_id"), with_inputs=True),
                       scored_path, mode="overwrite")
    scored = tables.read_table(spark, scored_path)
    record = capture.capture_record(
        F.concat(F.lit("batch-"), F.col("_row_id").cast("string")), F.current_timestamp(),
        vectors.format_csv(F.col("inputs")), F.col("probability_of_default").cast("string"))
    capture.write_capture(scored.select(*record), work_path(spark, data_dir, "capture_store", "batch_scoring"))
    out = scored.select(spec.key, "probability_of_default",
                        metrics.risk_level(F.col("probability_of_default")).alias("risk_level"))
    return out


@store.lists_inputs_once
def score_new_applicants(spark: SparkSession, data_dir: str, applicants: DataFrame, history: DataFrame,
                         rounds: int = ROUNDS, rare_share: float = config.RARE_SHARE) -> DataFrame:
    """Score raw applicants that training never saw, with their raw credit history.

    The model and its feature spec are those saved for ``data_dir``: medians, fill values, merged
    levels and column order come from there, and nothing is fitted on the new rows. Levels that
    the spec doesn't know count as ``Other`` or as none. Requests go to the capture store.
    """
    fitted, spec, names = trained_model(spark, data_dir, rounds, rare_share)
    gold = layers.to_gold(layers.clean_applications(applicants, medians=spec.medians), layers.rollup_bureau(history))
    shown = ("ext_source_1", "organization_type", "bureau_credit_count", config.HISTORY_MISSING)
    merged = {c: encode.merged_level(c, kept) for c, kept in spec.kept_levels.items()}
    encoded = gold.select(F.struct(*(merged.get(c, F.col(c)).alias(c) for c in (spec.key, *shown))).alias("_shown"), *encode.encode_columns(spec))
    scored = model.score(encoded, fitted, spec, names, keep=("_shown",), with_inputs=True)
    path = store.new_version(work_path(spark, data_dir, "scores", "new_applicants"))
    tables.write_table(scored, path)  # scored once, for the result and the capture
    scored = tables.read_table(spark, path)
    capture.write_capture(scored.select(*capture.capture_record(
        F.concat(F.lit("new-"), F.col("_shown")[spec.key].cast("string")), F.current_timestamp(), vectors.format_csv(F.col("inputs")),
        F.col("probability_of_default").cast("string"))), work_path(spark, data_dir, "capture_store", "new_applicants"))
    return scored.select("_shown.*", "probability_of_default", metrics.risk_level(F.col("probability_of_default")).alias("risk_level"))


def model_roundtrip(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Score gold rows with the model as it was fitted (or last loaded), save it with its
    spec, load both in a fresh session and score the same rows again."""
    _, spec, fitted = _train(spark, data_dir, rounds=rounds)
    path = store.new_version(model_base(spark, data_dir, "roundtrip", rounds))
    model.save_model(spark, fitted, spec, path)
    loaded, spec2, names2 = model.load_model(spark.newSession(), path)
    encoded = encode.one_hot(_gold(spark, data_dir), spec, keep=(spec.key,))
    before = model.score(encoded, fitted, spec, output="probability_before",
                         keep=(spec.key, *spec.columns))
    after = model.score(before, loaded, spec2, names2, output="probability_after",
                        keep=(spec.key, "probability_before"))
    return after.select(spec.key, "probability_before", "probability_after")
