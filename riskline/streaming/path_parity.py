"""Hourly agreement of the two scoring paths, watched while their answers arrive.

Answers are filed by the UTC hour of their request. A micro-batch judges again only the hours that
its answers can touch, so the counts are right whatever order files come in, and a late partner turns
a lone answer into a pair. An answer still alone once newer requests have come from beyond the wait is
reported, once. Filing an answer twice does no harm, since repeats count once, and counts replace those
of earlier batches; so a batch may be repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import utc_hour_index
from riskline.sources import store, tables
from riskline.streaming.capture_streams import exact_file_glob, run_to_end

WAIT_SECONDS = 60  # between the requests of a pair, at most

_ANSWERS = "request_id string, scorer string, requested_at timestamp, probability double, hour_index long"
_COUNTS = "hour_index long, batch long, newest timestamp, n_pairs long, n_match long, n_endpoint_only long, n_api_only long"
LONE = "request_id string, scorer string, requested_at timestamp, hour_index long"


def settled(answers: DataFrame, wait: int) -> DataFrame:
    """One row per pair, or per lone answer: its ``scorer`` (null: a pair), time, hour and whether both agree."""
    def side(scorer: str):
        return F.max(F.when(F.col("scorer") == scorer, F.struct("requested_at", "probability")))

    sides = answers.groupBy("request_id").agg(side(config.ENDPOINT).alias("endpoint"), side(config.API).alias("api"))
    apart = F.abs(F.unix_micros("endpoint.requested_at") - F.unix_micros("api.requested_at"))
    agree = F.abs(F.col("endpoint.probability") - F.col("api.probability")) < config.PARITY_TOLERANCE

    def row(scorer, time, match):
        return F.struct(scorer.cast("string").alias("scorer"), time.alias("requested_at"), match.alias("match"))

    pair = row(F.lit(None), F.least("endpoint.requested_at", "api.requested_at"), F.coalesce(agree, F.lit(False)))
    alone = [row(F.lit(name), F.col(f"{part}.requested_at"), F.lit(False))
             for name, part in ((config.ENDPOINT, "endpoint"), (config.API, "api"))]
    rows = F.when(apart <= wait * 1_000_000, F.array(pair)).otherwise(F.array(*alone))
    return sides.select("request_id", F.inline(rows)).where("requested_at is not null").withColumn("hour_index", utc_hour_index("requested_at"))


def newest_counts(counts: DataFrame) -> DataFrame:
    """Of each hour, the counts of the last batch that touched it."""
    last = F.max_by(F.struct("n_pairs", "n_match", "n_endpoint_only", "n_api_only"), "batch").alias("last")
    return counts.groupBy("hour_index").agg(F.max("batch").alias("batch"), F.max("newest").alias("newest"), last).select(
        "hour_index", "batch", "newest", "last.*")


def parity_stream(stream: DataFrame, base: str, wait: int = WAIT_SECONDS, available_now: bool = True):
    """Start watching a stream of logged answers; files, reports and counts go below ``base``."""
    span = F.make_dt_interval(secs=F.lit(wait))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = batch.where(F.col("scorer").isin(config.ENDPOINT, config.API) & F.col("requested_at").isNotNull()).select(
            "request_id", "scorer", "requested_at", "probability", utc_hour_index("requested_at").alias("hour_index"))
        reach = [F.min(utc_hour_index(F.col("requested_at") - span)).alias("first"), F.max(utc_hour_index(F.col("requested_at") + span)).alias("last"),
                 F.max("requested_at").alias("newest")]
        # Answers that had not waited long enough at the last batch may be due now.
        before = store.added_batches(spark, f"{base}/counts", _COUNTS).where(F.col("batch") < batch_id).select(
            F.max("newest").alias("requested_at")).where("requested_at is not null")
        reached = own.groupBy("hour_index").agg(*reach).drop("hour_index").collect()  # a row per hour of the batch
        if not reached:
            return
        reached += before.groupBy().agg(*reach).where("newest is not null").collect()
        newest = max(r.newest for r in reached)
        hours = {hour for r in reached for hour in range(r.first, r.last + 1)}
        margin = -(-wait // 3600)
        around = sorted({hour + step for hour in hours for step in range(-margin, margin + 1)})

        own.hint("rebalance", "hour_index").write.mode("append").partitionBy("hour_index").parquet(f"{base}/answers")
        filed = spark.read.schema(_ANSWERS).parquet(f"{base}/answers").where(F.col("hour_index").isin(around))
        rows = settled(filed, wait).where(F.col("hour_index").isin(sorted(hours))).persist()
        due = rows.where(F.col("scorer").isNotNull() & (F.col("requested_at") + span < F.lit(newest)))
        due.select("request_id", "scorer", "requested_at", "hour_index").join(
            lone_answers(spark, base).where(F.col("hour_index").isin(sorted(hours))), ["request_id", "scorer"], "left_anti").write.parquet(
            store.new_version(f"{base}/lone/{batch_id:012d}"))
        counts = rows.groupBy("hour_index").agg(
            F.count_if(F.col("scorer").isNull()).alias("n_pairs"), F.count_if("match").alias("n_match"),
            F.count_if(F.col("scorer") == config.ENDPOINT).alias("n_endpoint_only"), F.count_if(F.col("scorer") == config.API).alias("n_api_only"))
        touched = spark.createDataFrame([(hour, batch_id, newest) for hour in sorted(hours)], "hour_index long, batch long, newest timestamp")
        store.add_batch(f"{base}/counts", batch_id, touched.join(counts, "hour_index", "left").na.fill(0), newest_counts)
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoints/parity")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def lone_answers(spark: SparkSession, base: str) -> DataFrame:
    """Answers reported as alone, each once. A partner that came later still counts in ``hourly_parity``."""
    return store.added_batches(spark, f"{base}/lone", LONE)


def hourly_parity(spark: SparkSession, base: str) -> DataFrame:
    """Pairs, agreements and lone answers of each hour, over all that has arrived."""
    counts = newest_counts(store.added_batches(spark, f"{base}/counts", _COUNTS))
    return counts.where("n_pairs + n_endpoint_only + n_api_only > 0").select(
        F.timestamp_seconds(F.col("hour_index") * 3600).alias("hour"), "n_pairs", "n_match",
        F.try_divide(F.col("n_match").cast("double"), F.col("n_pairs")).alias("match_rate"), "n_endpoint_only", "n_api_only")


def parity_stream_hourly(spark: SparkSession, data_dir: str, wait: int = WAIT_SECONDS) -> DataFrame:
    """Per UTC hour, how often both scoring paths agree, and the answers that only one of them gave."""
    base = store.table_stream_path(spark, data_dir, "prediction_log", f"parity_{wait}")
    schema = tables.read_raw(spark, data_dir, "prediction_log").schema
    source = spark.readStream.schema(schema).parquet(exact_file_glob(f"{data_dir.rstrip('/')}/prediction_log.parquet"))
    run_to_end(parity_stream(source, base, wait))
    return hourly_parity(spark, base)


HOURLY_PARITY_SQL = """
WITH answers AS (SELECT DISTINCT request_id, scorer, requested_at, probability FROM prediction_log),
e AS (SELECT * FROM answers WHERE scorer = 'endpoint'),
a AS (SELECT * FROM answers WHERE scorer = 'api'),
pairs AS (
    SELECT e.request_id, least(e.requested_at, a.requested_at) AS requested_at,
           coalesce(abs(e.probability - a.probability) < 0.0001, false) AS agree
    FROM e JOIN a ON e.request_id = a.request_id AND abs(epoch_us(e.requested_at) - epoch_us(a.requested_at)) <= 60000000),
settled AS (
    SELECT requested_at, 1 AS pair, agree::INT AS agree, 0 AS endpoint, 0 AS api FROM pairs
    UNION ALL SELECT requested_at, 0, 0, 1, 0 FROM e WHERE request_id NOT IN (SELECT request_id FROM pairs)
    UNION ALL SELECT requested_at, 0, 0, 0, 1 FROM a WHERE request_id NOT IN (SELECT request_id FROM pairs))
SELECT date_trunc('hour', requested_at) AS hour, sum(pair)::BIGINT AS n_pairs, sum(agree)::BIGINT AS n_match,
       sum(agree)::DOUBLE / nullif(sum(pair), 0) AS match_rate, sum(endpoint)::BIGINT AS n_endpoint_only, sum(api)::BIGINT AS n_api_only
FROM settled GROUP BY 1
"""
