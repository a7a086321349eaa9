"""Monitoring jobs over the capture table and the stored baselines.

Batches are capture files (as the scheduled check sees them) or UTC days and hours of
inference time (as the streams see them). All compare per-feature means with the newest
baseline by z-score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import config
from riskline.functions import vectors
from riskline.functions.numeric import utc_day, utc_hour
from riskline.operators import drift
from riskline.session import work_path
from riskline.sources import baseline, store, tables

VERDICT_SCHEMA = T.ArrayType(T.StructType([T.StructField("column", T.StringType()),
                                           T.StructField("z_score", T.DoubleType())]))


def capture_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw(spark, data_dir, "capture_log")


def newest_baseline(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    return baseline.newest_features(tables.read_raw(spark, data_dir, "baseline_stats"))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.accepted_lines(capture_table(spark, data_dir))


# --- parsing and validation ----------------------------------------------------------------

def capture_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input text of every capture line and its values (NaN for nan, NULL for bad tokens)."""
    data = vectors.payload_text(F.col("capture_data"))
    return capture_table(spark, data_dir).select("event_id", data.alias("data"), vectors.parse_values(data).alias("values"))


def request_vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture line with whether it is a valid request vector, and why not."""
    lines = drift.validate_lines(capture_table(spark, data_dir))
    return lines.select("event_id", "capture_file", F.col("reason").isNull().alias("valid"), "reason", "n_values")


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of accepted capture lines; rejected lines go to a quarantine table."""
    capture = capture_table(spark, data_dir)
    parsed_path = work_path(spark, data_dir, "capture", "parsed")
    quarantine_path = work_path(spark, data_dir, "capture", "quarantine")
    tables.write_table(drift.rejected_lines(capture), quarantine_path, mode="overwrite")
    tables.write_table(drift.accepted_lines(capture), parsed_path, mode="overwrite")
    return tables.read_table(spark, parsed_path)


def request_payload_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted vectors formatted back into a CSV request line and a JSON request body."""
    acc = _accepted(spark, data_dir)
    return acc.select("event_id", vectors.format_csv("features").alias("csv"), vectors.format_json("features").alias("body"))


def baseline_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baselines as one row per feature, in list order."""
    return baseline.feature_list(tables.read_raw(spark, data_dir, "baseline_stats")).select(
        "baseline_id", "position", "name", "inferred_type", "numeric", "mean", "std_dev")


def named_capture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted vectors in long form, each position named by the newest baseline."""
    features, n = newest_baseline(spark, data_dir)
    return drift.named_values(_accepted(spark, data_dir), features, n)


# --- batch statistics and drift -------------------------------------------------------------

def capture_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each named feature over accepted vectors, per capture file."""
    features, n = newest_baseline(spark, data_dir)
    return drift.feature_means(_accepted(spark, data_dir), features, n, ["capture_file"])


def baseline_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file and numeric feature: the batch mean beside the baseline's."""
    features, n = newest_baseline(spark, data_dir)
    means = drift.feature_means(_accepted(spark, data_dir), features, n, ["capture_file"])
    return drift.join_baseline(means, features).select(
        "capture_file", "position", "feature", "mean", "baseline_mean", "baseline_std")


def _file_drift(spark: SparkSession, data_dir: str, accepted: DataFrame | None = None) -> DataFrame:
    features, n = newest_baseline(spark, data_dir)
    acc = accepted if accepted is not None else _accepted(spark, data_dir)
    return drift.mean_drift(drift.feature_means(acc, features, n, ["capture_file"]), features)


def mean_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file and feature: z of the mean against the baseline, and drift."""
    return _file_drift(spark, data_dir).select("capture_file", "position", "feature", "mean", "z", "drifted")


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished capture file: status, drifted features and counts."""
    capture = capture_table(spark, data_dir)
    _, n = newest_baseline(spark, data_dir)
    lines = drift.validate_lines(capture.where(drift.is_jsonl()))
    files = lines.groupBy("capture_file").agg(F.count_if(F.col("reason").isNull()).alias("n_accepted"))
    found = drift.violations(_file_drift(spark, data_dir), ["capture_file"])
    out = files.join(found, "capture_file", "left")
    status = drift.verdict_status(F.col("n_accepted"), F.col("n_violations"))
    return out.select(
        "capture_file", status.alias("status"), (status == F.lit("drift_detected")).alias("drift_detected"),
        F.coalesce(F.col("violations"), F.array().cast(VERDICT_SCHEMA)).alias("violations"),
        F.coalesce(F.col("n_violations"), F.lit(0)).alias("n_violations"), F.lit(n).cast("int").alias("n_features"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where captured batches break the baseline's expectations."""
    features, n = newest_baseline(spark, data_dir)
    return drift.check_constraints(_accepted(spark, data_dir), features, n)


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: accepted and rejected lines by reason, width problems, repeats."""
    _, n = newest_baseline(spark, data_dir)
    return drift.capture_quality(capture_table(spark, data_dir), n)


def late_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: lines that reached a file of a later hour, and by how much."""
    return drift.late_lines(capture_table(spark, data_dir))


def period_drift(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    """Per UTC ``day`` or ``hour`` of inference and numeric feature: values, mean, z, drift."""
    features, n = newest_baseline(spark, data_dir)
    key = utc_day("inference_time").alias("day") if period == "day" else utc_hour("inference_time").alias("hour")
    means = drift.feature_means(_accepted(spark, data_dir), features, n, [key])
    return drift.mean_drift(means, features).select(period, "feature", "n_values", "mean", "z", "drifted")


def daily_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of traffic: lines checked and the features that drifted."""
    acc = _accepted(spark, data_dir)
    features, n = newest_baseline(spark, data_dir)
    per_day = acc.groupBy(utc_day("inference_time").alias("day")).agg(F.count(F.lit(1)).alias("n_lines"))
    scores = drift.mean_drift(drift.feature_means(acc, features, n, [utc_day("inference_time").alias("day")]), features)
    found = drift.violations(scores, ["day"])
    out = per_day.join(found, "day", "left")
    n_drifted = F.coalesce(F.col("n_violations"), F.lit(0))
    return out.select(
        "day", "n_lines", n_drifted.alias("n_drifted"),
        F.coalesce(F.transform("violations", lambda v: v["column"]), F.array().cast("array<string>")).alias("drifted_features"),
        F.when(n_drifted > 0, F.lit("drift_detected")).otherwise(F.lit("ok")).alias("status"))


# --- freshness, newest batch and the scheduled check ----------------------------------------

def _default_as_of(capture: DataFrame) -> Column:
    """Default check time: when the newest capture file was written (derived from data)."""
    return F.lit(capture.agg(F.max("file_modified")).first()[0])


def fresh_capture_filter(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                         max_age_hours: float = config.MAX_CAPTURE_AGE_HOURS) -> DataFrame:
    """Capture lines whose file is at most two hours old at the check time."""
    capture = capture_table(spark, data_dir)
    at = F.lit(as_of) if as_of is not None else _default_as_of(capture)
    out = drift.fresh_only(capture, at, max_age_hours)
    return out.select("event_id", "capture_file", "file_modified",
                      F.col("event_metadata.inference_time").alias("inference_time"))


def latest_capture_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the newest finished capture file."""
    out = drift.latest_batch(capture_table(spark, data_dir))
    return out.select("event_id", "capture_file", "file_modified",
                      F.col("event_metadata.inference_time").alias("inference_time"),
                      vectors.payload_text(F.col("capture_data")).alias("data"))


def check_latest(capture: DataFrame, features: DataFrame, n_features: int, as_of: Column,
                 max_age_hours: float = config.MAX_CAPTURE_AGE_HOURS) -> DataFrame:
    """One verdict for the newest fresh capture file at ``as_of``: status, drift flag,
    violations, baseline width, the batch checked and the accepted lines in it."""
    spark = capture.sparkSession
    newest = drift.latest_file(capture)
    fresh = drift.fresh_only(newest, as_of, max_age_hours).select("capture_file")
    batch = capture.join(F.broadcast(fresh), "capture_file", "left_semi")
    acc = drift.accepted_lines(batch)
    scores = drift.mean_drift(drift.feature_means(acc, features, n_features, ["capture_file"]), features)
    found = drift.violations(scores, ["capture_file"])
    counted = acc.groupBy("capture_file").agg(F.count(F.lit(1)).alias("rows_checked"))
    found_row = fresh.join(counted, "capture_file", "left").join(found, "capture_file", "left")
    # At most one batch is found; a default row makes the result exactly one row without a join.
    empty = spark.range(1).select(
        F.lit(None).cast("string").alias("capture_file"), F.lit(None).cast("long").alias("rows_checked"),
        F.lit(None).cast(VERDICT_SCHEMA).alias("violations"), F.lit(None).cast("int").alias("n_violations"))
    candidates = found_row.select("capture_file", "rows_checked", "violations", "n_violations", F.lit(1).alias("_rank")) \
        .unionByName(empty.withColumn("_rank", F.lit(0)))
    row = candidates.agg(F.max_by(F.struct("capture_file", "rows_checked", "violations", "n_violations"), "_rank")
                         .alias("r")).select("r.*")
    status = drift.verdict_status(F.col("rows_checked"), F.col("n_violations"))
    return row.select(
        status.alias("status"), (status == F.lit("drift_detected")).alias("drift_detected"),
        F.when(status == F.lit("drift_detected"), F.col("violations")).otherwise(F.array().cast(VERDICT_SCHEMA))
        .alias("violations"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.when(status != F.lit("no_data"), F.col("capture_file")).alias("batch"),
        F.when(status != F.lit("no_data"), F.col("rows_checked")).otherwise(F.lit(0)).cast("long").alias("rows_checked"))


def drift_monitor_latest_capture(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                                 on_drift=None) -> DataFrame:
    """The scheduled drift check: newest fresh capture file against the newest baseline.

    The verdict is appended to a log that lasts from run to run; on drift,
    ``on_drift(spark, data_dir, batch)`` is called.
    """
    capture = capture_table(spark, data_dir)
    features, n = newest_baseline(spark, data_dir)
    at = F.lit(as_of) if as_of is not None else _default_as_of(capture)
    computed = check_latest(capture, features, n, at)
    row = computed.first()
    verdict = spark.createDataFrame([row], computed.schema)
    verdict.withColumn("checked_at", at).write.mode("append").json(store.lasting_path(spark, data_dir, "verdicts"))
    if row["drift_detected"] and on_drift:
        on_drift(spark, data_dir, row["batch"])
    return verdict


def replayed_checks(spark: SparkSession, data_dir: str, start: dt.datetime | None = None, period_hours: float = 24.0) -> DataFrame:
    """Replay the scheduled check at ``start`` (UTC if naive; default: UTC midnight of the
    first file's day), ``start + period``, ... up to the newest
    file time plus one period; each run sees only files written by its check time.

    The newest visible file per check time is an as-of lookup done without pairing every
    check with every file: files are bucketed by the first check that sees them, the
    newest file per bucket is kept, and a running maximum over the (few) check times
    carries it forward. Drift is then computed only for the files some check selects.
    """
    capture = capture_table(spark, data_dir)
    features, n = newest_baseline(spark, data_dir)
    period_us = int(period_hours * 3600 * 1_000_000)
    files = capture.where(drift.is_jsonl()).groupBy("capture_file").agg(F.max("file_modified").alias("file_modified"))
    bounds = files.agg(F.min(F.unix_micros("file_modified")).alias("lo"),
                       F.max(F.unix_micros("file_modified")).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], T.StructType([T.StructField("violations", VERDICT_SCHEMA)])).select(
            F.lit(None).cast("timestamp").alias("check_time"), F.lit("").alias("status"), F.lit(False).alias("drift_detected"),
            F.lit(0).alias("n_violations"), F.lit("").alias("batch"), F.lit(0).cast("long").alias("rows_checked"), "violations")
    day_us = 24 * 3600 * 1_000_000
    if start is None:
        first_us = bounds["lo"] // day_us * day_us  # UTC midnight of the first file's day
    else:
        aware = start if start.tzinfo is not None else start.replace(tzinfo=dt.timezone.utc)
        first_us = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    start_us = F.lit(first_us)
    n_checks = (bounds["hi"] - first_us + period_us) // period_us + 1
    checks = spark.range(n_checks).select(F.col("id").alias("k"),
                                          F.timestamp_micros(start_us + F.col("id") * F.lit(period_us)).alias("check_time"))
    # First check index that sees each file: ceil((modified - start) / period), at least 0.
    first_k = F.greatest(F.lit(0), F.ceil((F.unix_micros("file_modified") - start_us) / F.lit(period_us)))
    per_k = files.groupBy(first_k.alias("k")).agg(F.max(F.struct("file_modified", "capture_file")).alias("m"))
    # The running maximum spans the check times only (one row per scheduled run).
    carried = (checks.join(per_k, "k", "left")
               .withColumn("m", F.max("m").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(config.MAX_CAPTURE_AGE_HOURS) * 3600))
    chosen = carried.select("k", "check_time", F.when(
        F.col("m").isNotNull() & (F.col("m.file_modified") >= F.col("check_time") - limit),
        F.col("m.capture_file")).alias("capture_file"))
    selected = chosen.where(F.col("capture_file").isNotNull()).select("capture_file").distinct()
    batch_lines = capture.join(selected, "capture_file", "left_semi")
    acc = drift.accepted_lines(batch_lines)
    scores = drift.mean_drift(drift.feature_means(acc, features, n, ["capture_file"]), features)
    found = drift.violations(scores, ["capture_file"])
    counted = acc.groupBy("capture_file").agg(F.count(F.lit(1)).alias("rows_checked"))
    out = chosen.join(counted, "capture_file", "left").join(found, "capture_file", "left")
    status = drift.verdict_status(F.col("rows_checked"), F.col("n_violations"))
    return out.select(
        "check_time", status.alias("status"), (status == F.lit("drift_detected")).alias("drift_detected"),
        F.when(status == F.lit("drift_detected"), F.col("n_violations")).otherwise(F.lit(0)).cast("int").alias("n_violations"),
        F.when(status != F.lit("no_data"), F.col("capture_file")).alias("batch"),
        F.when(status != F.lit("no_data"), F.col("rows_checked")).otherwise(F.lit(0)).cast("long").alias("rows_checked"),
        F.when(status == F.lit("drift_detected"), F.col("violations")).otherwise(F.array().cast(VERDICT_SCHEMA)).alias("violations"))


def monitor_schedule_replay(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                            period_hours: float = 24.0) -> DataFrame:
    """What each run of the scheduled check saw and found (see ``replayed_checks``)."""
    return replayed_checks(spark, data_dir, start, period_hours).drop("violations")


_HISTORY = ("check_time timestamp, status string, batch string, rows_checked bigint, "
            "violations array<struct<column: string, z_score: double>>")


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check for every full hour of the capture log, log the verdicts that the lasting
    log doesn't have yet, and return the log. The first check that finds a file drifted is due
    to start retraining."""
    files = capture_table(spark, data_dir).where(drift.is_jsonl())
    hour = 3600 * 1_000_000
    bounds = files.agg(F.min(F.unix_micros("file_modified")), F.max(F.unix_micros("file_modified"))).first()
    base = store.table_log_path(spark, data_dir, "capture_log", "hourly_verdicts")

    def logged() -> DataFrame:
        written = store.versions(spark, base)
        return spark.read.schema(_HISTORY).parquet(*written) if written else spark.createDataFrame([], _HISTORY)

    if bounds[0] is not None:
        first, last = (-(-b // hour) * hour for b in bounds)
        newest = logged().agg(F.max(F.unix_micros("check_time"))).first()[0]
        first = first if newest is None else newest + hour
        if first <= last:
            start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first)
            checks = replayed_checks(spark, data_dir, start, 1.0).where(F.unix_micros("check_time") <= last)
            checks.select("check_time", "status", "batch", "rows_checked", "violations").write.parquet(store.new_version(base))
    drifted = F.col("status") == "drift_detected"
    earliest = F.row_number().over(Window.partitionBy("batch", "status").orderBy("check_time")) == 1  # one file's few checks
    return logged().withColumn("retraining_due", drifted & earliest)


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

_NUM = vectors.NUMBER_PATTERN

_LINES_CTE = f"""
lines AS (
  SELECT event_id, capture_file, file_modified, event_metadata.inference_time AS inference_time,
         capture_data.endpoint_input.data AS data,
         list_transform(string_split(capture_data.endpoint_input.data, ','), lambda t: trim(t)) AS toks,
         capture_data.endpoint_output.data AS out
  FROM capture_log),
v AS (
  SELECT *, CASE WHEN data IS NULL THEN 'null_data' WHEN trim(data) = '' THEN 'empty_data'
                 WHEN NOT list_bool_and(list_transform(toks, lambda t: regexp_matches(t, '{_NUM}') OR lower(t) = 'nan'))
                 THEN 'bad_token' END AS reason
  FROM lines),
acc AS (
  SELECT event_id, capture_file, file_modified, inference_time,
         list_transform(toks, lambda t: CASE WHEN regexp_matches(t, '{_NUM}') THEN TRY_CAST(t AS DOUBLE) END) AS features,
         len(toks)::INT AS n_values,
         CASE WHEN regexp_matches(trim(out), '{_NUM}') THEN TRY_CAST(trim(out) AS DOUBLE) END AS probability
  FROM v WHERE reason IS NULL AND capture_file LIKE '%.jsonl'),
nb AS (SELECT * FROM baseline_stats ORDER BY created_at DESC LIMIT 1),
bfx AS (SELECT generate_subscripts(features, 1) - 1 AS position, unnest(features) AS f FROM nb),
bf AS (SELECT position::INT AS position, f.name AS feature, f.inferred_type AS inferred_type,
              f.numerical_statistics AS ns FROM bfx)
"""

CAPTURE_VALUES_SQL = f"""
SELECT event_id, capture_data.endpoint_input.data AS data,
       list_transform(string_split(capture_data.endpoint_input.data, ','),
                      lambda t: CASE WHEN lower(trim(t)) = 'nan' THEN 'NaN'::DOUBLE
                                WHEN regexp_matches(trim(t), '{_NUM}') THEN TRY_CAST(trim(t) AS DOUBLE) END) AS "values"
FROM capture_log
"""

VECTOR_VALIDATION_SQL = f"""
WITH {_LINES_CTE}
SELECT event_id, capture_file, reason IS NULL AS valid, reason,
       CASE WHEN data IS NOT NULL THEN len(toks) END::INT AS n_values
FROM v
"""

ACCEPTED_CAPTURE_SQL = f"WITH {_LINES_CTE} SELECT * FROM acc"

BASELINE_ENTRIES_SQL = """
WITH x AS (SELECT baseline_id, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS f
           FROM baseline_stats)
SELECT baseline_id, position::INT AS position, f.name AS name, f.inferred_type AS inferred_type,
       f.numerical_statistics IS NOT NULL AS "numeric",
       f.numerical_statistics.mean AS mean, f.numerical_statistics.std_dev AS std_dev
FROM x
"""

NAMED_CAPTURE_VALUES_SQL = f"""
WITH {_LINES_CTE}
SELECT a.event_id, a.capture_file, bf.position, bf.feature, a.features[bf.position + 1] AS value
FROM acc a, bf
"""

_MEANS_CTE = f"""{_LINES_CTE},
long AS (SELECT a.capture_file, bf.position, bf.feature, a.features[bf.position + 1] AS value FROM acc a, bf),
m AS (SELECT capture_file, position, feature, count(value) AS n_values, avg(value) AS mean
      FROM long GROUP BY capture_file, position, feature),
z AS (SELECT m.*, bf.ns.mean AS baseline_mean, bf.ns.std_dev AS baseline_std,
             abs(m.mean - bf.ns.mean) / bf.ns.std_dev AS z
      FROM m JOIN bf ON m.position = bf.position
      WHERE bf.ns IS NOT NULL AND bf.ns.std_dev <> 0)
"""

FILE_FEATURE_MEANS_SQL = f"WITH {_MEANS_CTE} SELECT * FROM m"

BASELINE_PAIRING_SQL = f"""
WITH {_MEANS_CTE}
SELECT m.capture_file, m.position, m.feature, m.mean, bf.ns.mean AS baseline_mean, bf.ns.std_dev AS baseline_std
FROM m JOIN bf ON m.position = bf.position WHERE bf.ns IS NOT NULL
"""

FILE_MEAN_DRIFT_SQL = f"""
WITH {_MEANS_CTE}
SELECT capture_file, position, feature, mean, z, coalesce(z > 3, false) AS drifted FROM z
"""

FILE_DRIFT_VERDICT_SQL = f"""
WITH {_MEANS_CTE},
files AS (SELECT capture_file, count(*) FILTER (WHERE reason IS NULL) AS n_accepted
          FROM v WHERE capture_file LIKE '%.jsonl' GROUP BY capture_file),
viol AS (SELECT capture_file,
                list({{'column': feature, 'z_score': round(z, 2)}} ORDER BY position) FILTER (WHERE z > 3) AS violations,
                count(*) FILTER (WHERE z > 3)::INT AS n_violations
         FROM z GROUP BY capture_file)
SELECT f.capture_file,
       CASE WHEN f.n_accepted = 0 THEN 'no_data' WHEN coalesce(n_violations, 0) > 0 THEN 'drift_detected' ELSE 'ok' END
         AS status,
       coalesce(f.n_accepted > 0 AND coalesce(n_violations, 0) > 0, false) AS drift_detected,
       coalesce(violations, []) AS violations, coalesce(n_violations, 0)::INT AS n_violations,
       (SELECT count(*) FROM bf)::INT AS n_features
FROM files f LEFT JOIN viol ON f.capture_file = viol.capture_file
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_LINES_CTE},
w AS (SELECT (SELECT count(*) FROM bf) AS nf),
pos AS (SELECT a.capture_file, a.features, len(a.features) AS n, p.position
        FROM acc a, w, LATERAL (SELECT unnest(range(greatest(w.nf, len(a.features)))) AS position) p),
j AS (SELECT pos.*, pos.features[pos.position + 1] AS value, bf.feature, bf.ns, w.nf
      FROM pos CROSS JOIN w LEFT JOIN bf ON pos.position = bf.position),
k AS (
  SELECT capture_file, position, feature, 'missing_column' AS kind FROM j WHERE position < nf AND n < position + 1
  UNION ALL SELECT capture_file, position, NULL, 'extra_column' FROM j WHERE position >= nf AND position < n
  UNION ALL SELECT capture_file, position, feature, 'completeness' FROM j
            WHERE position < nf AND ns IS NOT NULL AND ns.num_missing = 0 AND value IS NULL
  UNION ALL SELECT capture_file, position, feature, 'negative' FROM j
            WHERE position < nf AND ns IS NOT NULL AND ns.min >= 0 AND value < 0)
SELECT capture_file, kind, position::INT AS position, any_value(feature) AS feature, count(*) AS n_lines
FROM k GROUP BY capture_file, kind, position
"""

CAPTURE_QUALITY_SQL = f"""
WITH {_LINES_CTE}
SELECT capture_file, capture_file LIKE '%.jsonl' AS is_jsonl, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'null_data') AS n_null_data,
       count(*) FILTER (WHERE reason = 'empty_data') AS n_empty_data,
       count(*) FILTER (WHERE reason = 'bad_token') AS n_bad_token,
       count(*) FILTER (WHERE reason IS NULL AND len(toks) < (SELECT count(*) FROM bf)) AS n_short,
       count(*) FILTER (WHERE reason IS NULL AND len(toks) > (SELECT count(*) FROM bf)) AS n_long,
       count(*) - count(DISTINCT event_id) AS n_repeated,
       max(file_modified) AS file_modified
FROM v GROUP BY capture_file
"""

LATE_LINES_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', event_metadata.inference_time) AS DATE) AS day,
         (date_diff('day', DATE '1970-01-01',
                    make_date(regexp_extract(capture_file, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*$', 1)::INT,
                              regexp_extract(capture_file, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*$', 2)::INT,
                              regexp_extract(capture_file, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*$', 3)::INT))
           * 24 + regexp_extract(capture_file, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*$', 4)::INT)
         - floor(epoch_us(event_metadata.inference_time) / 3600000000) AS late
  FROM capture_log WHERE capture_file LIKE '%.jsonl')
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE late > 0) AS n_late,
       coalesce(max(late) FILTER (WHERE late > 0), 0)::INT AS max_late_hours
FROM l GROUP BY day
"""

FRESH_LINES_SQL = """
SELECT event_id, capture_file, file_modified, event_metadata.inference_time AS inference_time
FROM capture_log
WHERE file_modified >= (SELECT max(file_modified) FROM capture_log) - INTERVAL 2 HOUR
"""

NEWEST_FILE_LINES_SQL = """
WITH newest AS (SELECT capture_file FROM capture_log WHERE capture_file LIKE '%.jsonl'
                ORDER BY file_modified DESC, capture_file DESC LIMIT 1)
SELECT event_id, capture_file, file_modified, event_metadata.inference_time AS inference_time,
       capture_data.endpoint_input.data AS data
FROM capture_log WHERE capture_file IN (SELECT capture_file FROM newest)
"""


def _period_sql(period: str) -> str:
    key = ("CAST(timezone('UTC', a.inference_time) AS DATE)" if period == "day"
           else "make_timestamptz(floor(epoch_us(a.inference_time) / 3600000000)::BIGINT * 3600000000)")
    return f"""
WITH {_LINES_CTE},
long AS (SELECT {key} AS {period}, bf.position, bf.feature, a.features[bf.position + 1] AS value FROM acc a, bf),
m AS (SELECT {period}, position, feature, count(value) AS n_values, avg(value) AS mean FROM long
      GROUP BY {period}, position, feature)
SELECT m.{period}, m.feature, m.n_values, m.mean, abs(m.mean - bf.ns.mean) / bf.ns.std_dev AS z,
       coalesce(abs(m.mean - bf.ns.mean) / bf.ns.std_dev > 3, false) AS drifted
FROM m JOIN bf ON m.position = bf.position WHERE bf.ns IS NOT NULL AND bf.ns.std_dev <> 0
"""


DAILY_DRIFT_SQL = _period_sql("day")
HOURLY_DRIFT_SQL = _period_sql("hour")

DAILY_DRIFT_SUMMARY_SQL = f"""
WITH {_LINES_CTE},
long AS (SELECT CAST(timezone('UTC', a.inference_time) AS DATE) AS day, bf.position, bf.feature,
                a.features[bf.position + 1] AS value FROM acc a, bf),
m AS (SELECT day, position, feature, avg(value) AS mean FROM long GROUP BY day, position, feature),
z AS (SELECT m.*, abs(m.mean - bf.ns.mean) / bf.ns.std_dev AS z FROM m JOIN bf ON m.position = bf.position
      WHERE bf.ns IS NOT NULL AND bf.ns.std_dev <> 0),
d AS (SELECT CAST(timezone('UTC', inference_time) AS DATE) AS day, count(*) AS n_lines FROM acc GROUP BY 1),
f AS (SELECT day, count(*) FILTER (WHERE z > 3)::INT AS n_drifted,
             coalesce(list(feature ORDER BY position) FILTER (WHERE z > 3), []) AS drifted_features
      FROM z GROUP BY day)
SELECT d.day, d.n_lines, coalesce(f.n_drifted, 0)::INT AS n_drifted, coalesce(f.drifted_features, []) AS drifted_features,
       CASE WHEN coalesce(f.n_drifted, 0) > 0 THEN 'drift_detected' ELSE 'ok' END AS status
FROM d LEFT JOIN f ON d.day = f.day
"""
