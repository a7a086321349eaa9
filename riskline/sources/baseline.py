"""Stored baselines: per-feature statistics of a training set, in model input order.

A baseline row holds ``features``: an ordered list of {name, inferred_type,
numerical_statistics}; string features have no statistics. The newest baseline (latest
``created_at``) is the one monitoring compares with. Its feature list is small (one entry
per model input), so Spark sends it to every task by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.sources import schemas



def feature_list(baselines: DataFrame) -> DataFrame:
    """One row per baseline and feature entry, keeping list order."""
    return baselines.select("baseline_id", F.posexplode("features").alias("position", "f")).select(
        "baseline_id", F.col("position").cast("int"), F.col("f.name").alias("name"),
        F.col("f.inferred_type").alias("inferred_type"),
        F.col("f.numerical_statistics").isNotNull().alias("numeric"),
        F.col("f.numerical_statistics.mean").alias("mean"),
        F.col("f.numerical_statistics.std_dev").alias("std_dev"),
        F.col("f.numerical_statistics.num_missing").alias("num_missing"),
        F.col("f.numerical_statistics.min").alias("min"))


def newest(baselines: DataFrame) -> DataFrame:
    """The baseline with the latest creation time (one row)."""
    return baselines.agg(F.max_by(F.struct("*"), "created_at").alias("b")).select("b.*")


def newest_features(baselines: DataFrame) -> tuple[DataFrame, int]:
    """Feature entries of the newest baseline, and how many there are."""
    entries = feature_list(newest(baselines)).drop("baseline_id")
    return entries, entries.count()


def write_baseline(profile: DataFrame, path: str, baseline_id: str, created_at: str | None = None,
                   mode: str = "errorifexists") -> str:
    """Write a feature profile (position, name, inferred_type and statistics) as one
    baseline document, features in position order."""
    entry = F.struct(
        F.col("name"), F.col("inferred_type"),
        F.when(F.col("inferred_type") != F.lit("String"), F.struct(
            F.col("num_present"), F.col("num_missing"), F.col("mean"),
            (F.col("mean") * F.col("num_present")).alias("sum"), F.col("std_dev"), F.col("min"), F.col("max"),
        )).alias("numerical_statistics"))
    doc = profile.agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("position"), entry.alias("e")))),
                    lambda s: s["e"]).alias("features"),
        F.max("num_present").alias("item_count"))
    created = F.to_timestamp(F.lit(created_at)) if created_at else F.current_timestamp()
    doc = doc.select(F.lit(baseline_id).alias("baseline_id"), created.alias("created_at"), "item_count", "features")
    doc.coalesce(1).write.mode(mode).json(path)
    return path


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BASELINE_STATS).json(path)
