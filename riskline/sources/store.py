"""Written results that outlive the run that made them.

A result lies under a folder named after the state of its input files and of the code, so any
later run finds it for as long as both stay the same, and none finds it once one has changed. Each
write is a new version; readers take the newest complete one, so neither a failed write nor a
concurrent reader does harm, and nothing is ever replaced.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from importlib.resources import files
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.session import checkpoint_dir, folder_tag
from riskline.sources.tables import table_path

# What the gold table, the feature spec and the models are made from.
MODEL_INPUTS = ("applications", "bureau")


def _path_and_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def source_digest(folder) -> str:
    """A digest of the Python files in and below ``folder``, a path or a package's resources."""
    found = []
    for item in folder.iterdir():
        if item.is_dir():
            found.append(f"{item.name}/ {source_digest(item)}")
        elif item.name.endswith(".py"):
            found.append(f"{item.name} {hashlib.sha1(item.read_bytes()).hexdigest()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


@cache
def code_state() -> str:
    """A digest of the code that stored results are made by."""
    return " ".join(source_digest(files("riskline") / name) for name in ("functions", "operators", "plans", "sources", "streaming"))


_listed: ContextVar[dict[str, str] | None] = ContextVar("listed", default=None)


def lists_inputs_once(job: Callable) -> Callable:
    """For jobs that ask for several stored results: each input table is listed once, when first needed."""
    @wraps(job)
    def run(*args, **options):
        if _listed.get() is not None:  # within another such job
            return job(*args, **options)
        token = _listed.set({})
        try:
            return job(*args, **options)
        finally:
            _listed.reset(token)

    return run


def table_state(spark: SparkSession, path: str) -> str:
    """A digest of a table's file names, sizes and modification times. Spark lists and adds up the
    files, so a table of very many doesn't pass through Python."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64(F.substring_index("path", "/", -1), "length", "modificationTime").cast("decimal(38,0)")
    return " ".join(map(str, files.agg(F.count("*"), F.sum(mark)).first()))


def input_state(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A digest of the code and of the state of the tables."""
    known, found = _listed.get(), [code_state()]
    for path in (table_path(data_dir, name) for name in sorted(names)):
        state = (known or {}).get(path) or table_state(spark, path)
        if known is not None:
            known[path] = state
        found.append(f"{path.rpartition('/')[2]} {state}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()[:12]


def result_path(spark: SparkSession, data_dir: str, *parts: str, inputs: tuple[str, ...] = MODEL_INPUTS) -> str:
    """Where versions of a result lie for the present state of its inputs."""
    return "/".join([checkpoint_dir(spark), "riskline", folder_tag(data_dir), input_state(spark, data_dir, inputs), *parts])


def lasting_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where streams and logs go on from run to run, whatever arrives in ``data_dir``."""
    return "/".join([checkpoint_dir(spark), "riskline", folder_tag(data_dir), "lasting", *parts])


def new_version(base: str) -> str:
    return f"{base}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """The complete versions below ``base``, oldest first. ``marker`` is the file written last;
    without one, every folder counts."""
    path, system = _path_and_system(spark, base)
    if not system.exists(path):
        return []
    names = sorted(status.getPath().getName() for status in system.listStatus(path))
    return [f"{base}/{name}" for name in names if not marker or system.exists(_path_and_system(spark, f"{base}/{name}/{marker}")[0])]


def _files(spark: SparkSession, path: str) -> set[tuple[str, int]]:
    """Path and modification time of each file of a table."""
    hadoop, system = _path_and_system(spark, path)
    listed, found = system.listFiles(hadoop, True), set()
    while listed.hasNext():
        file = listed.next()
        found.add((file.getPath().toUri().getPath(), file.getModificationTime()))
    return found


def table_stream_path(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """Where a stream over the files of a table goes on, its checkpoints below ``checkpoints``.

    File streams know files by path alone. So once a file that was read has changed or gone,
    the stream starts anew in a folder of its own, as it does with changed code; new files alone let it go on.
    """
    base = lasting_path(spark, data_dir, "table_streams", name, hashlib.sha1(code_state().encode()).hexdigest()[:12])
    begun = versions(spark, base, marker="")
    if begun:
        logs, system = _path_and_system(spark, f"{begun[-1]}/checkpoints/*/sources/0/*")
        if not system.globStatus(logs):
            return begun[-1]
        lines = spark.read.text(logs.toString()).where("value like '{%'").distinct().collect()
        read = [json.loads(line.value) for line in lines]
        present = _files(spark, table_path(data_dir, table))
        if all((unquote(urlparse(file["path"]).path), file["timestamp"]) in present for file in read):
            return begun[-1]
    return new_version(base)


def table_log_path(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """Where a log about a table goes on while files are only added. Once a file that it is about has
    changed or gone, a new log begins."""
    base, present = lasting_path(spark, data_dir, "table_logs", name), _files(spark, table_path(data_dir, table))
    begun = versions(spark, base, marker="")
    known = versions(spark, f"{begun[-1]}/about") if begun else []
    about = {(r.path, r.modified) for r in spark.read.parquet(known[-1]).collect()} if known else set()
    path = begun[-1] if begun and about <= present else new_version(base)
    if about != present:
        spark.createDataFrame(sorted(present), "path string, modified long").coalesce(1).write.parquet(new_version(f"{path}/about"))
    return f"{path}/log"


def stored_table(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest complete table below ``base``; if there is none, ``build`` it and write it."""
    if not versions(spark, base):
        build().write.parquet(new_version(base))
    return spark.read.parquet(versions(spark, base)[-1])


# Micro-batches after which what they wrote is added up in one table.
MERGED_BATCHES = 100


def add_batch(base: str, batch_id: int, sums: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write what one micro-batch adds to a running total below ``base``.

    A repeated batch writes another attempt of the same, and readers take one attempt of each
    batch. ``merge`` adds up rows of equal keys; now and then it makes one table of all batches so far.
    """
    if batch_id and batch_id % MERGED_BATCHES == 0:
        merge(added_batches(sums.sparkSession, base, sums.schema)).write.parquet(new_version(f"{base}/{batch_id - 1:012d}-total"))
    sums.write.parquet(new_version(f"{base}/{batch_id:012d}"))


def added_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """All rows below ``base`` that still have to be added up, each batch once."""
    found: list[str] = []
    for batch in versions(spark, base, marker=""):
        attempts = versions(spark, batch)
        if attempts:
            found = [attempts[0]] if batch.endswith("-total") else [*found, attempts[0]]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
