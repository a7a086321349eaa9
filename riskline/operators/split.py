"""Exact stratified splitting and ordered probe sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline import config

# Most rows of the offsets table: with many classes, fewer hash buckets are enough.
MAX_OFFSET_ROWS = 1 << 20


def test_quotas(counts: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test rows per class (``label``, ``_quota``) from rows per class (``label``, ``n``):
    ceil(test_size * n) in all, floor shares first, the rest one each to the largest
    fractional remainders, ties to the smaller label."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    size = math.ceil(test_size * total - 1e-9)
    exact = F.lit(size).cast("decimal(38,0)") * F.col("n")
    shares = counts.select(label, F.floor(exact / max(1, total)).cast("long").alias("share"), (exact % max(1, total)).alias("rest"))
    left = size - (shares.agg(F.sum("share")).first()[0] or 0)
    order = F.row_number().over(Window.orderBy(F.desc("rest"), label))  # over the classes, not their rows
    return shares.select(label, (F.col("share") + (order <= left).cast("long")).alias("_quota"))


def stratified_split(df: DataFrame, label: str = config.LABEL, test_size: float = config.TEST_SIZE,
                     seed: int = config.SPLIT_SEED, row_id: str | None = "_row_id", rows_per_bucket: int = 10_000,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test counts.

    Rows are ordered within their class by a seeded hash of their identity (``row_id``
    if present, else all columns). The hash's top bits form order-preserving buckets;
    counts per (class, bucket) are a small table whose running totals give each bucket's
    offset, and a window inside each bucket ranks its rows. A row goes to test when its
    rank is within its class's quota. The counts do not depend on partitioning, and the
    same seed gives the same split.
    """
    ident = F.col(row_id) if row_id and row_id in df.columns else F.struct(*[F.col(c) for c in df.columns])
    h = F.xxhash64(F.lit(seed), ident)
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    found = counts.agg(F.count("*").alias("classes"), F.sum("n").alias("rows"), F.count_if(F.col(label).isNull()).alias("nulls")).first()
    if found["nulls"]:
        raise ValueError("the label has NULL values")
    room = max(0, int(math.log2(MAX_OFFSET_ROWS / max(1, found["classes"]))) if found["classes"] < MAX_OFFSET_ROWS else 0)
    bits = max(0, min(16, room, math.ceil(math.log2(max(1, (found["rows"] or 0) / rows_per_bucket)))))
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0))
    per_bucket = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(test_quotas(counts, label, test_size), label).drop("_n"))
    within = Window.partitionBy(label, "_b").orderBy("_h", *([F.col(row_id)] if row_id and row_id in df.columns else []))
    ranked = hashed.join(offsets, [label, "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within))
    out = ranked.withColumn(split_col, F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_h", "_b", "_offset", "_quota", "_rank")


def first_n(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-k plan, no global sort)."""
    if not order_by:
        raise ValueError("an explicit order is required")
    return df.orderBy(*order_by).limit(n)
