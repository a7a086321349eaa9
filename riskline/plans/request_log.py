"""Jobs over the request log of the two scoring paths (the managed endpoint and the
API), and over logged scores joined with realised default labels.

Rows logged twice are exact copies of one (request, path) pair, so de-duplication
groups on that pair; pairing the two paths groups on the request. Each is a single
map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import utc_day
from riskline.operators import metrics
from riskline.session import work_path
from riskline.sources import report, tables

def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with exact repeats removed (one row per request and path)."""
    return tables.read_raw(spark, data_dir, "prediction_log").dropDuplicates(["request_id", "scorer"])


def applicant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One realised label per applicant id (repeated applicant rows are copies)."""
    apps = tables.read_raw(spark, data_dir, "applications")
    return apps.groupBy(config.KEY).agg(F.first(config.LABEL).alias(config.LABEL))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful, scored requests of known applicants, with the applicant's label."""
    # Repeats are exact copies, so rows can be filtered before repeats are removed.
    log = tables.read_raw(spark, data_dir, "prediction_log").where(
        (F.col("http_status") == 200) & F.col("probability").isNotNull() & ~F.isnan("probability")
        & F.col(config.KEY).isNotNull()).dropDuplicates(["request_id", "scorer"])
    return log.join(applicant_labels(spark, data_dir), config.KEY)


def pair_paths(log: DataFrame) -> DataFrame:
    """One row per request with each path's fields side by side (NULL where a path is
    absent); de-duplication and pairing happen in one aggregate on the request id.

    Repeated rows of a (request, path) pair are exact copies, so any aggregate of one
    path's field returns that field; one aggregate per field keeps the plan a hash
    aggregate, and fields a caller does not use are pruned from it.
    """
    def side(name: str, field: str):
        return F.max(F.when(F.col("scorer") == F.lit(name), F.col(field)))
    out = log.groupBy("request_id").agg(*[
        side(name, field).alias(f"{prefix}_{alias}")
        for name, prefix in ((config.ENDPOINT, "endpoint"), (config.API, "api"))
        for field, alias in (("probability", "probability"), ("http_status", "status"),
                             ("latency_ms", "latency_ms"), ("model_version", "version"))])
    return out.withColumn("abs_diff", F.abs(F.col("endpoint_probability") - F.col("api_probability"))).select(
        "request_id", "endpoint_probability", "endpoint_status", "endpoint_latency_ms", "endpoint_version",
        "api_probability", "api_status", "api_latency_ms", "api_version", "abs_diff")


def _match(tol: float = config.PARITY_TOLERANCE):
    return F.coalesce(F.col("abs_diff") < F.lit(tol), F.lit(False))


def _paired(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_paths(tables.read_raw(spark, data_dir, "prediction_log"))


# --- jobs -------------------------------------------------------------------------------

def paired_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both paths' outputs per request, keeping requests seen by only one path."""
    return _paired(spark, data_dir).select(
        "request_id", "endpoint_probability", "endpoint_status", "endpoint_latency_ms",
        "api_probability", "api_status", "api_latency_ms", "abs_diff")


def prediction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests on which both paths agree within the tolerance; a missing side is a mismatch."""
    out = _paired(spark, data_dir).agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(_match()).alias("n_match"))
    return out.withColumn("match_rate", F.try_divide(F.col("n_match").cast("double"), F.col("n_requests")))


def scorer_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: rounded probabilities of both paths, a match flag on the unrounded
    values, and rounded latencies. A summary (matches out of requests, mean latency per
    path) is written next to the report."""
    paired = _paired(spark, data_dir)
    out = paired.select(
        "request_id",
        F.round("endpoint_probability", 4).alias("endpoint_probability"),
        F.round("api_probability", 4).alias("api_probability"),
        _match().alias("match"),
        F.round("endpoint_latency_ms", 1).alias("endpoint_latency_ms"),
        F.round("api_latency_ms", 1).alias("api_latency_ms"))
    # The job's paths are scoped to this run, so replacing the summary replaces only this run's.
    scorer_parity_summary(spark, data_dir).coalesce(1).write.mode("overwrite") \
        .json(work_path(spark, data_dir, "reports", "scorer_parity_summary"))
    return out


def scorer_parity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: requests, requests where the paths agree, the agreement rate, each path's
    mean latency (over its logged rows) and the latency ratio of the API to the endpoint."""
    paired = _paired(spark, data_dir)
    out = paired.agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(_match()).alias("n_match"),
        F.avg("endpoint_latency_ms").alias("endpoint_mean_latency_ms"),
        F.avg("api_latency_ms").alias("api_mean_latency_ms"))
    return out.select(
        "n_requests", "n_match", F.try_divide(F.col("n_match").cast("double"), F.col("n_requests")).alias("match_rate"),
        "endpoint_mean_latency_ms", "api_mean_latency_ms",
        F.try_divide(F.col("api_mean_latency_ms"), F.col("endpoint_mean_latency_ms")).alias("latency_ratio"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per path, and its ratio to the endpoint's mean."""
    per_path = metrics.latency_summary(request_log(spark, data_dir))
    # One row per scoring path: the endpoint's mean is read across that small table.
    endpoint_ms = F.max(F.when(F.col("scorer") == F.lit(config.ENDPOINT), F.col("mean_latency_ms"))) \
        .over(Window.partitionBy())
    return per_path.select("scorer", "n_rows", "mean_latency_ms",
                           F.try_divide(F.col("mean_latency_ms"), endpoint_ms).alias("ratio"))


def daily_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency and error share of each path per UTC day of request."""
    log = request_log(spark, data_dir)
    return (log.groupBy(utc_day("requested_at").alias("day"), "scorer")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("latency_ms").alias("mean_latency_ms"),
                 F.count_if(F.col("http_status") != 200).alias("_errors"))
            .select("day", "scorer", "n_rows", "mean_latency_ms",
                    (F.col("_errors").cast("double") / F.col("n_rows")).alias("error_share")))


def parity_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the two paths per pair of served model versions."""
    both = _paired(spark, data_dir).where(F.col("endpoint_version").isNotNull() & F.col("api_version").isNotNull())
    out = both.groupBy("endpoint_version", "api_version").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(_match()).alias("n_match"),
        F.max("abs_diff").alias("max_abs_diff"))
    return out.select("endpoint_version", "api_version", "n_requests", "n_match",
                      (F.col("n_match").cast("double") / F.col("n_requests")).alias("match_rate"), "max_abs_diff")


def risk_classification(spark: SparkSession, data_dir: str, threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """Logged probabilities turned into a 0/1 prediction and a low/high risk level."""
    log = request_log(spark, data_dir).where(F.col("probability").isNotNull())
    out = metrics.classify(log, "probability", threshold)
    return out.select("request_id", "scorer", "probability", "prediction", "risk_level")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each path's logged probabilities against realised labels."""
    return metrics.roc_auc(scored_rows(spark, data_dir), by=("scorer",))


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per path and model version."""
    return metrics.roc_auc(scored_rows(spark, data_dir), by=("scorer", "model_version"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or reject each path and model version by AUC against the minimum."""
    return metrics.quality_gate(roc_auc_by_segment(spark, data_dir)).select(
        "scorer", "model_version", "auc", "passed", "status")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision and recall of each path at the risk threshold."""
    rows = metrics.classify(scored_rows(spark, data_dir))
    return metrics.precision_recall(rows, by=("scorer",)).select(
        "scorer", "tp", "fp", "fn", "tn", "precision", "recall")


def default_rate_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised default rate per logged risk level and path."""
    rows = metrics.classify(scored_rows(spark, data_dir))
    out = rows.groupBy("scorer", "risk_level").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(config.LABEL) == 1).alias("defaults"),
        F.avg("probability").alias("mean_probability"))
    return out.select("scorer", "risk_level", "n_rows", "defaults",
                      (F.col("defaults").cast("double") / F.col("n_rows")).alias("default_rate"), "mean_probability")


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path and tenth of the probability scale: rows, realised defaults, and the precision
    and recall that a threshold at the band's lower end would give."""
    band = F.least(F.floor(F.col("probability") * 10).cast("int"), F.lit(9))
    # The product may round across a band's edge; the edge itself decides.
    band = F.when((band < 9) & (F.col("probability") >= (band + 1) / 10), band + 1).when(F.col("probability") < band / 10, band - 1).otherwise(band)
    bands = scored_rows(spark, data_dir).groupBy("scorer", band.alias("band")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(config.LABEL) == 1).alias("defaults"),
        F.avg("probability").alias("mean_probability"))
    above = Window.partitionBy("scorer").orderBy(F.desc("band"))  # at most ten rows a path
    return bands.select(
        "scorer", "band", "n_rows", "defaults", (F.col("defaults") / F.col("n_rows")).alias("default_rate"), "mean_probability",
        (F.sum("defaults").over(above) / F.sum("n_rows").over(above)).alias("precision"),
        F.coalesce(F.try_divide(F.sum("defaults").over(above), F.sum("defaults").over(Window.partitionBy("scorer"))),
                   F.lit(0.0)).alias("recall"))


def evaluation_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics report of the endpoint's logged scores, written as nested JSON and read back.
    The gate's decision, taken from the written AUC, is stored beside it."""
    rows = scored_rows(spark, data_dir).where(F.col("scorer") == F.lit(config.ENDPOINT))
    path = work_path(spark, data_dir, "reports", "endpoint_evaluation")
    report.write_report(metrics.evaluation_report(rows), path, mode="overwrite")
    metrics.quality_gate(report.read_metric(spark, path).withColumnRenamed("value", "auc")).write.mode("overwrite").json(f"{path}_gate")
    return report.read_report(spark, path)


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

_DISTINCT_LOG = "SELECT DISTINCT * FROM prediction_log"

_PAIRED_CTE = f"""
d AS ({_DISTINCT_LOG}),
e AS (SELECT * FROM d WHERE scorer = 'endpoint'),
a AS (SELECT * FROM d WHERE scorer = 'api'),
ids AS (SELECT DISTINCT request_id FROM d),
p AS (
  SELECT ids.request_id,
         e.probability AS endpoint_probability, e.http_status AS endpoint_status, e.latency_ms AS endpoint_latency_ms,
         a.probability AS api_probability, a.http_status AS api_status, a.latency_ms AS api_latency_ms,
         abs(e.probability - a.probability) AS abs_diff
  FROM ids LEFT JOIN e ON e.request_id = ids.request_id LEFT JOIN a ON a.request_id = ids.request_id)
"""

PAIRED_PATHS_SQL = f"WITH {_PAIRED_CTE} SELECT * FROM p"

PATH_AGREEMENT_SQL = f"""
WITH {_PAIRED_CTE}
SELECT count(*) AS n_requests, count(*) FILTER (WHERE abs_diff < 0.0001) AS n_match,
       (count(*) FILTER (WHERE abs_diff < 0.0001))::DOUBLE / count(*) AS match_rate
FROM p
"""

PARITY_REPORT_SQL = f"""
WITH {_PAIRED_CTE}
SELECT request_id, round(endpoint_probability, 4) AS endpoint_probability, round(api_probability, 4) AS api_probability,
       coalesce(abs_diff < 0.0001, false) AS match,
       round(endpoint_latency_ms, 1) AS endpoint_latency_ms, round(api_latency_ms, 1) AS api_latency_ms
FROM p
"""

LATENCY_BY_PATH_SQL = f"""
WITH d AS ({_DISTINCT_LOG}),
s AS (SELECT scorer, count(*) AS n_rows, avg(latency_ms) AS mean_latency_ms FROM d GROUP BY scorer)
SELECT scorer, n_rows, mean_latency_ms,
       mean_latency_ms / (SELECT mean_latency_ms FROM s WHERE scorer = 'endpoint') AS ratio
FROM s
"""

DAILY_LATENCY_SQL = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, scorer, count(*) AS n_rows,
       avg(latency_ms) AS mean_latency_ms,
       (count(*) FILTER (WHERE http_status <> 200))::DOUBLE / count(*) AS error_share
FROM ({_DISTINCT_LOG}) GROUP BY 1, 2
"""

PARITY_BY_VERSION_SQL = f"""
WITH d AS ({_DISTINCT_LOG}),
e AS (SELECT * FROM d WHERE scorer = 'endpoint'), a AS (SELECT * FROM d WHERE scorer = 'api'),
p AS (SELECT e.model_version AS endpoint_version, a.model_version AS api_version,
             abs(e.probability - a.probability) AS abs_diff
      FROM e JOIN a ON e.request_id = a.request_id)
SELECT endpoint_version, api_version, count(*) AS n_requests,
       count(*) FILTER (WHERE abs_diff < 0.0001) AS n_match,
       (count(*) FILTER (WHERE abs_diff < 0.0001))::DOUBLE / count(*) AS match_rate,
       max(abs_diff) AS max_abs_diff
FROM p GROUP BY 1, 2
"""

RISK_LEVELS_SQL = f"""
SELECT request_id, scorer, probability, (probability >= 0.5)::INT AS prediction,
       CASE WHEN probability >= 0.5 THEN 'high' ELSE 'low' END AS risk_level
FROM ({_DISTINCT_LOG}) WHERE probability IS NOT NULL
"""

_SCORED_CTE = f"""
d AS ({_DISTINCT_LOG}),
l AS (SELECT DISTINCT sk_id_curr, target FROM applications),
s AS (SELECT d.*, l.target FROM d JOIN l ON d.sk_id_curr = l.sk_id_curr
      WHERE d.http_status = 200 AND d.probability IS NOT NULL)
"""


def _auc_sql(keys: str) -> str:
    return f"""
WITH {_SCORED_CTE},
g AS (SELECT {keys}, probability, count(*) FILTER (WHERE target = 1) AS pos,
             count(*) FILTER (WHERE target = 0) AS neg FROM s GROUP BY {keys}, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY probability
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g)
SELECT {keys}, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c GROUP BY {keys}
"""


ROC_AUC_BY_PATH_SQL = _auc_sql("scorer")
ROC_AUC_BY_PATH_AND_VERSION_SQL = _auc_sql("scorer, model_version")

AUC_GATE_SQL = f"""
SELECT scorer, model_version, auc, coalesce(auc >= 0.70, false) AS passed,
       CASE WHEN coalesce(auc >= 0.70, false) THEN 'PendingManualApproval' ELSE 'Rejected' END AS status
FROM ({ROC_AUC_BY_PATH_AND_VERSION_SQL})
"""

PRECISION_RECALL_SQL = f"""
WITH {_SCORED_CTE},
c AS (SELECT scorer,
             count(*) FILTER (WHERE target = 1 AND probability >= 0.5) AS tp,
             count(*) FILTER (WHERE target = 0 AND probability >= 0.5) AS fp,
             count(*) FILTER (WHERE target = 1 AND probability < 0.5) AS fn,
             count(*) FILTER (WHERE target = 0 AND probability < 0.5) AS tn
      FROM s GROUP BY scorer)
SELECT scorer, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall
FROM c
"""

DEFAULT_RATE_BY_RISK_SQL = f"""
WITH {_SCORED_CTE}
SELECT scorer, CASE WHEN probability >= 0.5 THEN 'high' ELSE 'low' END AS risk_level,
       count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS defaults,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS default_rate,
       avg(probability) AS mean_probability
FROM s GROUP BY 1, 2
"""

ENDPOINT_EVALUATION_SQL = f"""
WITH {_SCORED_CTE},
se AS (SELECT * FROM s WHERE scorer = 'endpoint'),
g AS (SELECT probability, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM se GROUP BY probability),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS neg_below FROM g),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (neg_below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS v FROM c),
cm AS (SELECT count(*) FILTER (WHERE target = 1 AND probability >= 0.5) AS tp,
              count(*) FILTER (WHERE target = 0 AND probability >= 0.5) AS fp,
              count(*) FILTER (WHERE target = 1 AND probability < 0.5) AS fn FROM se)
SELECT {{'auc': {{'value': (SELECT v FROM auc), 'standard_deviation': 'NaN'}},
        'recall': {{'value': CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END, 'standard_deviation': 'NaN'}},
        'precision': {{'value': CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END,
                       'standard_deviation': 'NaN'}}}} AS binary_classification_metrics
FROM cm
"""

PARITY_SUMMARY_SQL = f"""
WITH {_PAIRED_CTE}
SELECT count(*) AS n_requests, count(*) FILTER (WHERE abs_diff < 0.0001) AS n_match,
       (count(*) FILTER (WHERE abs_diff < 0.0001))::DOUBLE / count(*) AS match_rate,
       avg(endpoint_latency_ms) AS endpoint_mean_latency_ms, avg(api_latency_ms) AS api_mean_latency_ms,
       avg(api_latency_ms) / avg(endpoint_latency_ms) AS latency_ratio
FROM p
"""

SCORE_GAINS_SQL = f"""
WITH labels AS (SELECT DISTINCT sk_id_curr, target FROM applications),
s AS (
  SELECT d.scorer, d.probability, l.target, least(9, (SELECT count(*) FROM range(1, 10) r(i) WHERE d.probability >= r.i / 10.0)) AS band
  FROM ({_DISTINCT_LOG}) d JOIN labels l USING (sk_id_curr) WHERE d.http_status = 200 AND d.probability IS NOT NULL),
b AS (
  SELECT scorer, band, count(*) AS n_rows, sum(target) AS defaults, avg(probability) AS mean_probability FROM s GROUP BY ALL)
SELECT scorer, CAST(band AS INTEGER) AS band, n_rows, CAST(defaults AS BIGINT) AS defaults, defaults / n_rows AS default_rate, mean_probability,
  sum(defaults) OVER above / sum(n_rows) OVER above AS "precision",
  coalesce(sum(defaults) OVER above / nullif(sum(defaults) OVER (PARTITION BY scorer), 0), 0) AS recall
FROM b WINDOW above AS (PARTITION BY scorer ORDER BY band DESC)
"""
