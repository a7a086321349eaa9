"""Drift monitoring over captured request vectors.

A capture line is accepted when its input text is non-empty and every token is a
number or ``nan``; its values bind to the baseline's features by position (extra values
ignored, missing ones NULL). Means per batch (a capture file, a UTC day or hour) are
compared with the baseline: ``z = |mean - baseline mean| / baseline std_dev``, drift
when ``z > 3``. Batch size plays no part in z, as the baseline deviation is a property
of the population.

Per-line work is a projection; every summary is one map-side-combined aggregate keyed
by (batch, position), so a hot batch costs one partial row per task before the shuffle.
The baseline's feature entries are few, so Spark broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline import config
from riskline.functions import vectors
from riskline.functions.numeric import nan_to_null, utc_day, utc_hour_index

ACCEPTED_COLUMNS = ["event_id", "capture_file", "file_modified", "inference_time", "features", "n_values", "probability"]


def is_jsonl(col: str = "capture_file", suffix: str = config.CAPTURE_SUFFIX) -> Column:
    return F.col(col).endswith(suffix)


def validate_lines(capture: DataFrame) -> DataFrame:
    """Every line with its rejection reason (NULL when valid), token count and parsed
    vector. Width is not checked here."""
    data = vectors.payload_text(F.col("capture_data"))
    lines = capture.select(
        "event_id", "capture_file", "file_modified",
        F.col("event_metadata.inference_time").alias("inference_time"),
        data.alias("data"), vectors.plain_values(data).alias("_plain"),
        vectors.output_probability(F.col("capture_data")).alias("probability"))
    # A plain vector without a bad token is read as it is; tokens of all other texts are matched one by one.
    plain, toks = ~F.exists("_plain", lambda v: v.isNull()), vectors.tokens("data")
    return lines.select(
        "event_id", "capture_file", "file_modified", "inference_time", "data",
        F.when(plain, F.lit(None)).otherwise(vectors.reason_from_tokens("data", toks)).alias("reason"),
        F.when(F.col("data").isNotNull(), F.size(F.split("data", ",", -1))).cast("int").alias("n_values"),
        F.when(plain, F.transform("_plain", nan_to_null)).otherwise(vectors.parse_tokens(toks)).alias("features"),
        "probability")


def validate_vectors(df: DataFrame, col: str, width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows on a CSV vector column into valid rows (with the parsed ``values``)
    and rejected rows (with a ``reason``). With ``width``, a vector of another length is
    rejected as ``wrong_width``."""
    reason = vectors.rejection_reason(F.col(col))
    if width is not None:
        reason = F.coalesce(reason, F.when(vectors.token_count(F.col(col)) != F.lit(width), F.lit("wrong_width")))
    checked = df.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).drop("reason").withColumn("values", vectors.parse_vector(F.col(col)))
    return valid, checked.where(F.col("reason").isNotNull())


def accepted_lines(capture: DataFrame, suffix: str | None = config.CAPTURE_SUFFIX) -> DataFrame:
    """Valid lines of finished capture files (names ending in ``suffix``; None keeps
    every file), as typed feature vectors."""
    lines = capture.where(is_jsonl(suffix=suffix)) if suffix else capture
    return validate_lines(lines).where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(capture: DataFrame, suffix: str | None = config.CAPTURE_SUFFIX) -> DataFrame:
    """Lines of finished capture files that fail validation, with their reason (for quarantine)."""
    lines = capture.where(is_jsonl(suffix=suffix)) if suffix else capture
    return validate_lines(lines).where(F.col("reason").isNotNull()).select(
        "event_id", "capture_file", "file_modified", "inference_time", "data", "reason")


def _bound_values(n_features: int) -> Column:
    """Values at baseline positions 0..n-1 (NULL where the vector is shorter)."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)), lambda i: F.get(F.col("features"), i))


def named_values(accepted: DataFrame, features: DataFrame, n_features: int) -> DataFrame:
    """Long form: one row per accepted line and baseline position, with the feature name."""
    long = accepted.select("event_id", "capture_file",
                           F.posexplode(_bound_values(n_features)).alias("position", "value"))
    names = features.select("position", F.col("name").alias("feature"))
    return long.join(names, "position").select(
        "event_id", "capture_file", F.col("position").cast("int"), "feature", "value")


def feature_means(accepted: DataFrame, features: DataFrame, n_features: int, keys: list[Column | str]) -> DataFrame:
    """Per batch key and baseline position: non-NULL values and their mean."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    long = accepted.select(*key_cols, F.posexplode(_bound_values(n_features)).alias("position", "value"))
    names = [c for c in long.columns if c not in ("position", "value")]
    means = long.groupBy(*names, "position").agg(F.count("value").alias("n_values"), F.avg("value").alias("mean"))
    entries = features.select("position", F.col("name").alias("feature"))
    return means.join(entries, "position").select(
        *names, F.col("position").cast("int"), "feature", "n_values", "mean")


def join_baseline(means: DataFrame, features: DataFrame) -> DataFrame:
    """Pair each batch mean with the baseline mean and deviation; non-numeric features drop."""
    numeric = features.where("numeric").select(
        "position", F.col("mean").alias("baseline_mean"), F.col("std_dev").alias("baseline_std"))
    return means.join(numeric, "position")


def mean_drift(means: DataFrame, features: DataFrame, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """z per batch and numeric feature with a non-zero deviation; drift when z > threshold
    (strict, before rounding; false when the batch mean is NULL)."""
    paired = join_baseline(means, features).where(F.col("baseline_std") != 0)
    z = F.abs(F.col("mean") - F.col("baseline_mean")) / F.col("baseline_std")
    return paired.withColumn("z", z).withColumn("drifted", F.coalesce(F.col("z") > F.lit(threshold), F.lit(False)))


def violations(drift: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch: drifted features as {column, z_score rounded to 2}, in position order.
    The list is bounded by the number of baseline features."""
    rec = F.struct(F.col("position"), F.col("feature").alias("column"), F.round("z", 2).alias("z_score"))
    return drift.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.when(F.col("drifted"), rec))),
                    lambda s: F.struct(s["column"].alias("column"), s["z_score"].alias("z_score"))).alias("violations"),
        F.count_if("drifted").cast("int").alias("n_violations"))


def verdict_status(n_accepted: Column, n_violations: Column) -> Column:
    return (F.when(F.coalesce(n_accepted, F.lit(0)) == 0, F.lit("no_data"))
            .when(F.coalesce(n_violations, F.lit(0)) > 0, F.lit("drift_detected"))
            .otherwise(F.lit("ok")))


def check_constraints(accepted: DataFrame, features: DataFrame, n_features: int) -> DataFrame:
    """Per capture file, kind and position: accepted lines breaking a baseline expectation.

    Kinds: ``missing_column`` (line shorter than position + 1), ``extra_column`` (a value
    beyond the baseline; feature NULL), ``completeness`` (NULL value where the baseline
    had none missing), ``negative`` (value < 0 where the baseline minimum was >= 0).
    String features get only the column checks.
    """
    width = F.greatest(F.lit(n_features), F.size("features"))
    long = accepted.select(
        "capture_file", F.size("features").alias("n"),
        F.posexplode(F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(F.col("features"), i)))
        .alias("position", "value"))
    entries = features.select("position", F.col("name").alias("feature"), "numeric",
                              F.col("num_missing").alias("_bmissing"), F.col("min").alias("_bmin"))
    joined = long.join(entries, "position", "left")
    inside = F.col("position") < F.lit(n_features)
    kinds = F.filter(F.array(
        F.when(inside & (F.col("n") < F.col("position") + 1), F.lit("missing_column")),
        F.when(~inside & (F.col("position") < F.col("n")), F.lit("extra_column")),
        F.when(inside & F.col("numeric") & (F.col("_bmissing") == 0) & F.col("value").isNull(), F.lit("completeness")),
        F.when(inside & F.col("numeric") & (F.col("_bmin") >= 0) & (F.col("value") < 0), F.lit("negative")),
    ), lambda k: k.isNotNull())
    flagged = joined.select("capture_file", "position", "feature", F.explode(kinds).alias("kind"))
    return flagged.groupBy("capture_file", "kind", "position").agg(
        F.first("feature").alias("feature"), F.count(F.lit(1)).alias("n_lines")).select(
        "capture_file", "kind", F.col("position").cast("int"), "feature", "n_lines")


def capture_quality(capture: DataFrame, n_features: int) -> DataFrame:
    """Per capture file: lines, accepted and rejected by reason, short and long vectors
    against the baseline width, and repeated lines."""
    lines = validate_lines(capture)
    ok = F.col("reason").isNull()
    return lines.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(ok).alias("n_accepted"),
        F.count_if(F.col("reason") == vectors.NULL_DATA).alias("n_null_data"),
        F.count_if(F.col("reason") == vectors.EMPTY_DATA).alias("n_empty_data"),
        F.count_if(F.col("reason") == vectors.BAD_TOKEN).alias("n_bad_token"),
        F.count_if(ok & (F.col("n_values") < n_features)).alias("n_short"),
        F.count_if(ok & (F.col("n_values") > n_features)).alias("n_long"),
        F.count_distinct("event_id").alias("_distinct"),
        F.max("file_modified").alias("file_modified"),
    ).select("capture_file", is_jsonl().alias("is_jsonl"), "n_lines", "n_accepted", "n_null_data", "n_empty_data",
             "n_bad_token", "n_short", "n_long", (F.col("n_lines") - F.col("_distinct")).alias("n_repeated"),
             "file_modified")


FILE_HOUR_PATTERN = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*$"


def file_hour_index(col: str = "capture_file") -> Column:
    """Whole hours since the epoch (UTC) of the YYYY/MM/DD/HH part of a capture file name."""
    def part(i: int) -> Column:
        return F.regexp_extract(F.col(col), FILE_HOUR_PATTERN, i).try_cast("int")
    day = F.unix_date(F.make_date(part(1), part(2), part(3)))
    return day.cast("long") * 24 + part(4)


def late_lines(capture: DataFrame) -> DataFrame:
    """Per UTC day of inference: lines, lines that reached a file of a later hour, and
    the largest lateness in hours."""
    lines = capture.where(is_jsonl()).select(
        utc_day("event_metadata.inference_time").alias("day"),
        (file_hour_index() - utc_hour_index("event_metadata.inference_time")).alias("late"))
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("late") > 0).alias("n_late"),
        F.coalesce(F.max(F.when(F.col("late") > 0, F.col("late"))), F.lit(0)).cast("int").alias("max_late_hours"))


def fresh_only(df: DataFrame, as_of: Column, max_age_hours: float = config.MAX_CAPTURE_AGE_HOURS,
               modified: str = "file_modified") -> DataFrame:
    """Keep rows whose file is at most ``max_age_hours`` old at ``as_of`` (exactly the
    limit is kept; files written after ``as_of`` are kept)."""
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_age_hours) * 3600))
    return df.where(F.col(modified) >= as_of - limit)


def latest_file(capture: DataFrame) -> DataFrame:
    """The newest finished capture file: latest modification, ties to the greatest name
    (one row: capture_file, file_modified; empty if there is none)."""
    newest = capture.where(is_jsonl()).agg(F.max(F.struct("file_modified", "capture_file")).alias("m"))
    return newest.where(F.col("m").isNotNull()).select("m.capture_file", "m.file_modified")


def latest_batch(capture: DataFrame) -> DataFrame:
    """Every line of the newest capture file (a one-row broadcast semi-join)."""
    return capture.join(F.broadcast(latest_file(capture).select("capture_file")), "capture_file", "left_semi")
