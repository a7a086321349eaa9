"""A credit-history roll-up that takes in deliveries without rereading older history.

Each delivery is rolled up by itself and added to the stored roll-up. The new state and a report
of what changed are written together, as a version of their own; the report is written last, so a version
without one doesn't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.operators import history
from riskline.sources import store

_DONE = "report/_SUCCESS"


def _reports(spark: SparkSession, base: str) -> DataFrame | None:
    written = store.versions(spark, base, _DONE)
    return spark.read.parquet(*(f"{version}/report" for version in written)) if written else None


def take_in(delivery: DataFrame, name: int, base: str) -> None:
    """Add one delivery of history rows to the roll-up below ``base``; one taken in before is left out."""
    spark = delivery.sparkSession
    known = _reports(spark, base)
    if known is not None and not known.where(F.col("delivery") == name).isEmpty():
        return
    version = store.new_version(base)
    history.partial_rollup(delivery).write.parquet(f"{version}/delivery")
    added = spark.read.parquet(f"{version}/delivery")
    states = store.versions(spark, base, _DONE)
    before = spark.read.parquet(f"{states[-1]}/rollup") if states else added.limit(0)
    history.merge_partial_rollups(before.unionByName(added)).write.parquet(f"{version}/rollup")
    total = spark.read.parquet(f"{version}/rollup").agg(
        F.count("*").alias("total_applicants"), F.sum("bureau_credit_count").alias("credit_count"), F.sum(config.ACTIVE_COUNT).alias("active_count"),
        F.sum("bureau_credit_sum_total").alias("credit_sum"), F.max("bureau_days_overdue_max").alias("days_overdue_max"))
    size = {"n_rows": delivery.count(), "n_applicants": added.count(), "n_new": added.join(before, config.KEY, "left_anti").count()}
    total.select(F.lit(name).cast("int").alias("delivery"), *(F.lit(n).cast("long").alias(c) for c, n in size.items()), "*").write.parquet(f"{version}/report")


def rollup(spark: SparkSession, base: str) -> DataFrame:
    """The stored roll-up after the last delivery, as ``bronze_to_silver_bureau`` gives it."""
    return history.finish_rollup(spark.read.parquet(f"{store.versions(spark, base, _DONE)[-1]}/rollup"))


def changes(spark: SparkSession, base: str) -> DataFrame:
    """What each delivery held and what the whole roll-up was after it."""
    return _reports(spark, base)
