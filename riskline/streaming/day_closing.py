"""Drift verdicts that are published once per day, and corrected if late lines change them.

A UTC day closes two hours after its end. Lines of files written by then are on time. Each
micro-batch adds its sums to a running total, publishes the days that have closed by the newest
file seen, and writes a correction for each published day whose features in drift have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.numeric import utc_day
from riskline.operators import drift
from riskline.plans import monitoring
from riskline.sources import store
from riskline.streaming.capture_streams import SUMS_COLUMNS, feature_means, log_source, position_sums, run_to_end, total_sums

CLOSING_HOURS = 2  # after the end of a day

_SUMS = f"day date, on_time boolean, position int, {SUMS_COLUMNS}"
VERDICT = ("day date, n_on_time long, n_late long, closing_features array<string>, final_features array<string>, "
           "closing_max_z double, final_max_z double, corrected boolean")


def _closing_time(day: str):
    return F.timestamp_seconds(F.unix_date(F.date_add(day, 1)).cast("long") * 86_400 + CLOSING_HOURS * 3600)


def verdicts(sums: DataFrame, features: DataFrame) -> DataFrame:
    """Per day: lines on time and late, and the features in drift at closing and over all lines."""
    lines = sums.where("position = 0").groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("on_time"), F.col("n_lines"))), F.lit(0)).alias("n_on_time"),
        F.coalesce(F.sum(F.when(~F.col("on_time"), F.col("n_lines"))), F.lit(0)).alias("n_late"))
    parts = sums.withColumn("part", F.explode(F.when(F.col("on_time"), F.array(F.lit("closing"), F.lit("final"))).otherwise(F.array(F.lit("final")))))
    scores = drift.mean_drift(feature_means(parts, features, "day", "part"), features)

    def found(part: str) -> list:
        own = F.col("part") == part
        names = F.array_sort(F.collect_list(F.when(own & F.col("drifted"), F.struct("position", "feature"))))
        return [F.transform(names, lambda f: f["feature"]).alias(f"{part}_features"), F.max(F.when(own, F.col("z"))).alias(f"{part}_max_z")]

    judged = scores.groupBy("day").agg(*found("closing"), *found("final"))
    nothing = F.array().cast("array<string>")
    return lines.join(judged, "day", "left").select(
        "day", "n_on_time", "n_late", F.coalesce("closing_features", nothing).alias("closing_features"),
        F.coalesce("final_features", nothing).alias("final_features"), "closing_max_z", "final_max_z",
        F.coalesce(F.col("closing_features") != F.col("final_features"), F.lit(False)).alias("corrected"))


def closing_stream(stream: DataFrame, features: DataFrame, base: str, available_now: bool = True):
    """Start publishing below ``base``: ``closings``, each day once, and ``corrections``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = utc_day("inference_time")
        accepted = drift.accepted_lines(batch).withColumn("day", day)
        on_time = (F.col("file_modified") <= _closing_time("day")).alias("on_time")
        store.add_batch(f"{base}/sums", batch_id, position_sums(accepted, F.col("day"), on_time, clock="file_modified"), total_sums)
        sums = running_sums(spark, base)
        now = verdicts(sums, features)
        # What a batch published before it was repeated stays as it is.
        if not store.versions(spark, f"{base}/closings/{batch_id:012d}"):
            newest = sums.agg(F.max("newest")).first()[0]
            due = now.where(_closing_time("day") <= F.lit(newest)).join(closings(spark, base), "day", "left_anti")
            due.write.parquet(store.new_version(f"{base}/closings/{batch_id:012d}"))
        if not store.versions(spark, f"{base}/corrections/{batch_id:012d}"):
            told = closings(spark, base).select("day", F.lit(-1).alias("batch"), F.col("final_features").alias("told")).union(
                corrections(spark, base).select("day", "batch", "final_features"))
            last = told.groupBy("day").agg(F.max_by("told", "batch").alias("told"))
            changed = now.join(last, "day").where(F.col("final_features") != F.col("told")).select(*now.columns, F.lit(batch_id).alias("batch"))
            changed.write.parquet(store.new_version(f"{base}/corrections/{batch_id:012d}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoints/closing")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def running_sums(spark: SparkSession, base: str) -> DataFrame:
    return total_sums(store.added_batches(spark, f"{base}/sums", _SUMS))


def closings(spark: SparkSession, base: str) -> DataFrame:
    """The verdicts as published when their days closed."""
    return store.added_batches(spark, f"{base}/closings", VERDICT)


def corrections(spark: SparkSession, base: str) -> DataFrame:
    """Later verdicts on published days, each with the micro-batch that changed it."""
    return store.added_batches(spark, f"{base}/corrections", f"{VERDICT}, batch int")


def drift_day_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's verdict at closing beside that over all its lines, from the capture log as a stream."""
    features, _ = monitoring.newest_baseline(spark, data_dir)
    base = store.table_stream_path(spark, data_dir, "capture_log", "day_closing")
    run_to_end(closing_stream(log_source(spark, data_dir), features, base))
    return verdicts(running_sums(spark, base), features)
