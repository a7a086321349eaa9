"""Training matrices as headerless CSV: the label first, then the features in spec order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_matrix(df: DataFrame, path: str, label: str, features: list[str], mode: str = "errorifexists") -> str:
    """Write label-first rows without header, index or key (missing values as empty)."""
    df.select(F.col(label).cast("int"), *[F.col(f"`{c}`").cast("double") for c in features]) \
        .write.mode(mode).option("header", "false").csv(path)
    return path


def read_matrix(spark: SparkSession, path: str, label: str, features: list[str]) -> DataFrame:
    """Read a headerless matrix back; column 0 is the label, the rest are named features."""
    schema = T.StructType([T.StructField(label, T.IntegerType())] +
                          [T.StructField(c, T.DoubleType()) for c in features])
    return spark.read.schema(schema).option("header", "false").csv(path)


def write_features(df: DataFrame, path: str, features: list[str], mode: str = "errorifexists") -> str:
    """Write the features only, with a header, as profiling input."""
    df.select(*[F.col(f"`{c}`") for c in features]).write.mode(mode).option("header", "true").csv(path)
    return path
