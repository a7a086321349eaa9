"""Table readers and writers for the raw inputs and the silver and gold layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table under its declared schema (no inference)."""
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_raw_with_row_id(spark: SparkSession, data_dir: str, name: str, column: str = "_row_id") -> DataFrame:
    """Read a raw table and add a row identity: a hash of all the row's values.

    It is the same wherever the files lie and however the rows are spread over them.
    Exact copies of a row share it; nothing that depends on it can tell them apart.
    """
    df = read_raw(spark, data_dir, name)
    return df.withColumn(column, F.xxhash64(*df.columns))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a directory of Parquet parts (or one file) as a single table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; types are inferred only when no schema is given."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a layer as unpartitioned Parquet. An existing table is kept (an error)
    unless ``mode`` says otherwise; the jobs replace only their own run's layers."""
    df.write.mode(mode).parquet(path)
    return path


def union_parts(dfs: list[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates and filling absent columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
