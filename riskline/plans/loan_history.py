"""The applicants' earlier loans with the lender itself as further features, and what they add to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import nan_to_null
from riskline.operators import encode, history, metrics, model, split
from riskline.plans import layers, training
from riskline.session import checkpointed
from riskline.sources import store, tables

REFUSED = "Refused"
PREVIOUS = ["prev_application_count", "prev_refused_count", "prev_credit_sum"]
MONTHS = ["pos_month_count", "pos_days_overdue_max", "pos_days_overdue_mean"]
FLAGS = ["prev_history_missing", "pos_history_missing"]
ADDED = [*PREVIOUS, *MONTHS, *FLAGS]

INPUTS = (*store.MODEL_INPUTS, "previous_applications", "pos_cash_balance")


def rollup_previous(applications: DataFrame) -> DataFrame:
    """Per applicant: earlier applications, how many were refused, and the credit granted in all."""
    return applications.groupBy(config.KEY).agg(
        F.count("*").alias(PREVIOUS[0]), F.count_if(F.col("name_contract_status") == REFUSED).alias(PREVIOUS[1]),
        F.sum(nan_to_null("amt_credit")).alias(PREVIOUS[2]))


def rollup_months(balances: DataFrame) -> DataFrame:
    """Per applicant: monthly balances of earlier loans, and the days past due in them."""
    return balances.groupBy(config.KEY).agg(F.count("*").alias(MONTHS[0]), F.max("sk_dpd").alias(MONTHS[1]), F.avg("sk_dpd").alias(MONTHS[2]))


def _extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended gold table with its row identity, written with its two silver roll-ups."""
    def silver(name: str, rollup) -> DataFrame:
        return store.stored_table(spark, store.result_path(spark, data_dir, "silver", inputs=(name,)),
                                  lambda: rollup(tables.read_raw(spark, data_dir, name)))

    def build() -> DataFrame:
        gold = layers.gold_table(spark, data_dir, with_row_id=True)
        parts = (("previous_applications", rollup_previous, PREVIOUS, FLAGS[0]), ("pos_cash_balance", rollup_months, MONTHS, FLAGS[1]))
        for name, rollup, columns, flag in parts:
            gold = history.attach_history(gold, silver(name, rollup), flag=flag, marker=columns[0], fill_cols=columns)
        return gold.select(*(c for c in gold.columns if c not in ADDED), *ADDED)

    return store.stored_table(spark, store.result_path(spark, data_dir, "gold_with_loans", inputs=INPUTS), build)


def gold_with_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold features with those of the applicants' earlier loans and their monthly balances."""
    return _extended(spark, data_dir).drop(layers.ROW_ID)


def loan_history_gain(spark: SparkSession, data_dir: str, rounds: int = training.ROUNDS) -> DataFrame:
    """Train with and without the earlier loans, and compare both models on the same held-out applicants."""
    rows = checkpointed(split.stratified_split(_extended(spark, data_dir)))
    scored = []
    for name, table in (("base", rows.drop(*ADDED)), ("extended", rows)):
        spec = encode.fit_spec(table.drop("split"))
        encoded = encode.one_hot(table, spec, keep=(spec.label, "split", layers.ROW_ID))
        fitted = model.train(encoded.where("split = 'train'"), spec, rounds=rounds)
        test = model.score(encoded.where("split = 'test'"), fitted, spec, output="probability", keep=(spec.label,))
        scored.append(test.withColumn("feature_set", F.lit(name)))
    scores = checkpointed(tables.union_parts(scored))
    n_train = rows.where("split = 'train'").count()
    found = metrics.roc_auc(scores, by=("feature_set",)).join(metrics.precision_recall(metrics.classify(scores), by=("feature_set",)), "feature_set")
    base = found.where("feature_set = 'base'").first()
    return found.select("feature_set", F.lit(n_train).cast("long").alias("n_train"), F.col("n_rows").alias("n_test"), "positives", "auc", "precision", "recall",
                        (F.col("auc") - F.lit(base["auc"] if base else None).cast("double")).alias("auc_gain"))


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

GOLD_WITH_LOANS_SQL = f"""
WITH gold AS ({layers.GOLD_FEATURES_SQL}),
prev AS (
  SELECT sk_id_curr, count(*) AS n, count(*) FILTER (name_contract_status = '{REFUSED}') AS refused,
         sum(CASE WHEN NOT isnan(amt_credit) THEN amt_credit END) AS credit
  FROM previous_applications GROUP BY ALL),
pos AS (SELECT sk_id_curr, count(*) AS n, max(sk_dpd) AS most, avg(sk_dpd) AS mean FROM pos_cash_balance GROUP BY ALL)
SELECT gold.*, coalesce(prev.n, 0) AS prev_application_count, coalesce(prev.refused, 0) AS prev_refused_count,
       coalesce(prev.credit, 0) AS prev_credit_sum, coalesce(pos.n, 0) AS pos_month_count, coalesce(pos.most, 0) AS pos_days_overdue_max,
       coalesce(pos.mean, 0) AS pos_days_overdue_mean, (prev.n IS NULL)::INT AS prev_history_missing, (pos.n IS NULL)::INT AS pos_history_missing
FROM gold LEFT JOIN prev USING (sk_id_curr) LEFT JOIN pos USING (sk_id_curr)"""
