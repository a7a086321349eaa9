"""Evaluation reports as nested JSON: metric name -> {value, standard_deviation}."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_METRIC = T.StructType([T.StructField("value", T.DoubleType()), T.StructField("standard_deviation", T.StringType())])
REPORT_SCHEMA = T.StructType([T.StructField("binary_classification_metrics", T.StructType([
    T.StructField("auc", _METRIC), T.StructField("recall", _METRIC), T.StructField("precision", _METRIC)]))])


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-row report as a single JSON document (NULL values kept)."""
    report.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path)


def read_metric(spark: SparkSession, path: str, field: str = "binary_classification_metrics.auc.value") -> DataFrame:
    """Read one metric back by its field path (as a gate does)."""
    return read_report(spark, path).select(F.col(field).alias("value"))
