"""WARC archives of web pages: writing with revisit records, and verified parallel reading.

Archives are plain WARC files, so Spark can read one in many splits. A split can only look for
the version line that opens a record, and a page may contain that line too. Every occurrence
is therefore a candidate, noted with the offset where its record would end. A file's first
record is genuine, and so is whatever a genuine record leads to: pointer jumping over the
offsets keeps just these, and whatever lies between two of them is put back into its page.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskline.llm.shared import read
from riskline.session import checkpoint_dir, checkpointed

VERSION = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
LINE_ENDS = "\r\n\u0085\u2028\u2029"  # written as %.. in urls, so that none can begin a header line
REVISIT_BYTES = 100  # shorter payloads are stored again rather than referred to


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of 100 bytes or more
    only that with the smallest page id is stored; the others' records refer to it. ``path``
    must be new and in storage that all executors share.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= REVISIT_BYTES
    rows.where(large).groupBy(F.unhex("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where(
        "copies > 1").select("same", "first").write.parquet(f"{path}/repeated")
    repeated = pages.sparkSession.read.parquet(f"{path}/repeated")  # its size is known now: Spark broadcasts it if small
    rows = rows.join(repeated, large & (F.unhex("digest") == F.col("same")), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    identifier = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    url = reduce(lambda text, char: F.replace(text, F.lit(char), F.lit(quote(char))), LINE_ENDS, F.col("url"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": identifier(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Refers-To": F.when(revisit, identifier(F.col("first"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Payload-Length": F.octet_length("payload").cast("string"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    head = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))  # leaves out nulls
    record = F.concat(F.lit(VERSION), head, F.lit(BLANK_LINE), body, F.lit("\r\n"))
    rows.select(record).write.option("lineSep", "\r\n").text(f"{path}/records")


@F.arrow_udf(LongType())
def _running_total(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Sum of the sizes of earlier rows from the same split; rows come in file order."""
    last, total = None, 0
    for splits, sizes in batches:
        splits, sizes = splits.to_numpy(zero_copy_only=False), sizes.to_numpy(zero_copy_only=False)
        before = np.empty(len(sizes), np.int64)
        edges = [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1).tolist(), len(sizes)]
        for start, end in zip(edges[:-1], edges[1:]):
            if end > start:
                total = total if splits[start] == last else 0
                before[start:end] = total + np.cumsum(sizes[start:end]) - sizes[start:end]
                last, total = splits[start], int(before[end - 1] + sizes[end - 1])
        yield pa.array(before)


_running_total = _running_total.asNondeterministic()  # depends on the rows before


def _field(name: str) -> Column:
    found = F.regexp_extract("head", rf"(?imd)^{name}: *(.*?) *\r?$", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each version line: ``file``, ``split``, ``before`` (offset in the split),
    ``size`` and ``raw`` (up to the next version line)."""
    text = spark.read.option("lineSep", VERSION).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       F.col("value").alias("raw"), (F.octet_length("value") + len(VERSION)).cast("long").alias("size")).select(
        "*", _running_total(F.xxhash64("file", "split"), "size").alias("before"))


def _chain(file: pd.DataFrame) -> pd.DataFrame:
    """Mark a file's genuine records and name for each other candidate the record it lies in."""
    file = file.sort_values("start", ignore_index=True)
    starts, number = file["start"].to_numpy(), len(file)
    ends = file["end"].fillna(-1).to_numpy(np.int64)
    place = np.minimum(np.searchsorted(starts, ends), number - 1)
    jump = np.append(np.where(starts[place] == ends, place, number), number)
    reached = np.zeros(number + 1, bool)
    reached[0] = True
    for _ in range(int(number).bit_length()):  # after k rounds: all records up to 2**k steps from the first
        reached[jump[reached]] = True
        jump = jump[jump]
    owner = np.maximum.accumulate(np.where(reached[:-1], np.arange(number), 0))
    return pd.DataFrame({"file": file["file"], "split": file["split"], "before": file["before"], "owner": starts[owner],
                         "start": starts})


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files in ``path``: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, if asked for, ``payload``.

    Length and digest of a stored payload are computed from its bytes; those of a revisit
    record are the ones that it states. The offsets of one file's records must fit in a task.
    """
    pieces = _candidates(spark, path)
    head = F.substring_index("raw", BLANK_LINE, 1)
    content = F.substring(F.col("raw").cast("binary"), F.octet_length("head") + len(BLANK_LINE) + 1, F.col("length").cast("int"))

    def parsed(raw: DataFrame) -> DataFrame:
        records = raw.withColumn("head", head).withColumn("length", F.expr(
            r"try_cast(regexp_extract(head, '(?imd)^Content-Length: *([0-9]+) *\r?$', 1) as long)")).withColumn("content", content)
        revisit = _field("WARC-Type") == "revisit"
        identifier = lambda name: F.regexp_extract(_field(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
        return records.select(
            *raw.drop("raw").columns, "length", (F.octet_length("head") + len(VERSION + BLANK_LINE + BLANK_LINE)).alias("around"),
            identifier("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"),
            _field("WARC-Type").alias("record_type"), identifier("WARC-Refers-To").alias("refers_to"),
            F.when(revisit, _field("WARC-Payload-Length").try_cast("long")).otherwise(F.octet_length("content")).alias("payload_bytes"),
            F.when(revisit, F.replace(_field("WARC-Payload-Digest"), F.lit("sha256:"), F.lit(""))).otherwise(
                F.sha2("content", 256)).alias("payload_digest"),
            *([F.col("content").alias("payload")] if payloads else []))

    noted = checkpointed(parsed(pieces))
    splits = noted.groupBy("file", "split").agg(F.sum("size").alias("total"))
    earlier = splits.alias("a").join(splits.alias("b"), F.expr("a.file = b.file and b.split < a.split"), "left").groupBy(
        "a.file", "a.split").agg((F.coalesce(F.sum("b.total"), F.lit(0)) - len(VERSION)).alias("base"))
    # Nothing precedes a file's first version line, so the first row of a file is empty.
    placed = noted.join(earlier, ["file", "split"]).withColumn("start", F.col("base") + F.col("before")).where("start >= 0")
    chain = checkpointed(placed.select("file", "split", "before", "start", (F.col("start") + F.col("around") + F.col("length")).alias("end"))
                         .groupBy("file").applyInPandas(_chain, "file string, split long, before long, owner long, start long"))
    names = [c for c in noted.columns if c not in ("file", "split", "before", "size", "length", "around")]
    inside = chain.where("owner != start").select("file", "owner").distinct()
    genuine = noted.join(chain.where("owner = start"), ["file", "split", "before"])
    if inside.isEmpty():
        return genuine.select(names)
    torn = pieces.join(chain.join(inside, ["file", "owner"]), ["file", "split", "before"]).groupBy("file", "owner").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "raw")))["raw"], VERSION).alias("raw"))
    return genuine.join(inside, ["file", "owner"], "left_anti").select(names).union(parsed(torn).select(names))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold of each page."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read(spark, data_dir, "pages"), path)
    return read_archives(spark, f"{path}/records", payloads=False).select(
        "page_id", F.col("payload_bytes").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
