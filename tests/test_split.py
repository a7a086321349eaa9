from pyspark.sql import functions as F

from riskline.operators import split


def test_large_classes_are_ranked_in_several_tasks(spark):
    rows = spark.range(60_000).select((F.col("id") % 10 == 0).cast("int").alias("target"), F.xxhash64("id").alias("_row_id"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = split.stratified_split(rows)
        assert found.select(F.spark_partition_id()).distinct().count() > 2  # two classes
        one_bucket = split.stratified_split(rows, rows_per_bucket=1_000_000)
        assert found.exceptAll(one_bucket).isEmpty()
    finally:
        spark.conf.set(setting, before)
