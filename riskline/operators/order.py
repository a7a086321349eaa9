"""Places of rows in the order of a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.session import checkpointed


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``at``, each row's place in the order of all rows, from 0.

    Tasks sort ranges of the table, and the sizes of the ranges before give each its start, so
    no task sees more than its own range.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(sorted_rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    counts = rows.groupBy(part).agg(F.count("*").alias("size"))  # one row per partition
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("part", part).join(counts.select("part", before.alias("before")), "part").withColumn(
        "at", F.col("before") + inside).drop("part", "before")
