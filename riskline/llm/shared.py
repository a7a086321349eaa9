"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.session import checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder. Spark knows the size of what it reads
    back, so it sends the table to all tasks if it is small and shuffles it if it is not."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sample_about(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """All rows, or if there are more than ``rows``, about that many, chosen by a hash of their id."""
    share = rows / max(rows, df.count())
    return df if share == 1 else df.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
