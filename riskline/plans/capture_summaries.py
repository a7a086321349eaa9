"""Small summaries of large capture logs: quantiles of any span of days, and fair hourly samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskline.functions.numeric import utc_day, utc_hour
from riskline.operators import drift
from riskline.plans import monitoring
from riskline.sources import store

SKETCH_SIZE = 1000  # keeps the rank of a quantile within about 0.4 %
QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}


def day_summaries(accepted: DataFrame) -> DataFrame:
    """Per UTC day and position of the vectors: number of values and a mergeable sketch of them."""
    values = accepted.select(utc_day("inference_time").alias("day"), F.posexplode("features").alias("position", "value"))
    return values.groupBy("day", "position").agg(F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def rolling_quantiles(summaries: DataFrame, features: DataFrame, days: int = 7) -> DataFrame:
    """Quantiles of each feature over the ``days`` that end with each day that has a summary."""
    present = summaries.select("day").distinct()
    spans = summaries.where("n_values > 0").withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spans.groupBy("day", "position").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))
    wanted = present.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(features.count() - 1))))
    found = wanted.join(merged, ["day", "position"], "left").join(features.select("position", F.col("name").alias("feature")), "position")
    return found.select("day", "feature", F.coalesce("n_values", F.lit(0)).alias("n_values"),
                        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def capture_quantiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme values of each captured feature over the last seven days, per day.

    The lines are read once, for the stored summaries of single days.
    """
    summaries = store.stored_table(spark, store.result_path(spark, data_dir, "capture_day_summaries", inputs=("capture_log",)),
                                   lambda: day_summaries(drift.accepted_lines(monitoring.capture_table(spark, data_dir))))
    return rolling_quantiles(summaries, monitoring.newest_baseline(spark, data_dir)[0])


def hourly_sample(lines: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """``size`` requests of each UTC hour, or all if there are fewer, and how many there were.

    The requests with the smallest hashes of their ids are kept. So repeats, file limits and order
    play no part, and samples of parts of the lines merge into that of the whole.
    """
    request = F.struct(F.col("event_metadata.inference_time").alias("time"), "capture_file", F.col("capture_data.endpoint_input.data").alias("data"))
    requests = lines.where(drift.is_jsonl() & F.col("event_metadata.inference_time").isNotNull()).groupBy("event_id").agg(F.min(request).alias("r"))
    requests = requests.select(utc_hour("r.time").alias("hour"), "event_id", "r.capture_file", "r.data")
    order = Window.partitionBy("hour").orderBy(F.xxhash64(F.lit(seed), "event_id"), "event_id")
    kept = requests.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    return kept.join(requests.groupBy("hour").agg(F.count("*").alias("n_requests")), "hour")


def capture_sample_hourly(spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0) -> DataFrame:
    """A fair sample of each hour's captured requests, for review by hand at any volume."""
    return hourly_sample(monitoring.capture_table(spark, data_dir), size, seed)
