"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution with skew-join splitting,
# UTC calendar, no web UI. Shuffle partitions are sized for the host; on a cluster
# set them for the data (roughly input bytes / 128 MB).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "riskline", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    local master with neither set, a fresh folder under the system temp directory is
    made and registered; on a cluster an unset folder is an error, since a
    machine-local path would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="riskline-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps neither repeat
    its work nor lose it with an executor. Spark removes the files once ``df`` is unused."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def run_id(spark: SparkSession) -> str:
    """This application's id, made safe for a folder name."""
    return re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)


def folder_tag(data_dir: str) -> str:
    """A short name for an input folder."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the shared folder for this run, namespaced by the input folder.

    Each application writes below its own run folder, so a job that replaces one of its
    outputs only ever replaces what this same run wrote.
    """
    return "/".join([checkpoint_dir(spark), "riskline", run_id(spark), folder_tag(data_dir), *parts])
