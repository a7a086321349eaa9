"""Who is being scored, compared with whom the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import string_columns, utc_day
from riskline.sources import schemas, tables


def level_shares(rows: DataFrame, columns: list[str], weight: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, column, level, share`` of each category level in ``rows``, a row counting ``weight`` times.

    Levels are exact texts, and NULL is one of them.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns)))
    counts = rows.select(*by, weight, pairs.alias("p")).groupBy(*by, "p.column", "p.level").agg(F.sum(weight).alias("n"))
    totals = rows.groupBy(*by).agg(F.sum(weight).alias("n_rows"))
    joined = counts.join(totals, list(by)) if by else counts.withColumn("n_rows", F.lit(totals.first()["n_rows"]))
    return joined.select(*by, "column", "level", "n_rows", (F.col("n") / F.col("n_rows")).alias("share"))


def category_shift(found: DataFrame, expected: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Half the summed differences between the shares of all levels, per ``by`` and column: 0 for equal
    mixes, 1 for mixes without a common level. Both tables come from ``level_shares``.

    What one mix has too much the other has too little, so the surplus of the levels found is all that is needed.
    """
    usual = expected.select(F.col("column").alias("_column"), F.col("level").alias("_level"), F.col("share").alias("_usual"))
    joined = found.join(usual, (F.col("column") == F.col("_column")) & F.col("level").eqNullSafe(F.col("_level")), "left")
    surplus = F.greatest(F.col("share") - F.coalesce("_usual", F.lit(0.0)), F.lit(0.0))
    return joined.groupBy(*by, "column").agg(F.first("n_rows").alias("n_requests"), F.least(F.sum(surplus), F.lit(1.0)).alias("shift"))


def category_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and category, how far the mix of scored applicants has moved from the training population.

    Requests are counted per day and applicant before they meet the applicants' categories, so an
    applicant with very many requests is one row a day.
    """
    applicants = tables.read_raw(spark, data_dir, "applications")
    columns = string_columns(applicants)
    applicants = applicants.select(config.KEY, *columns).dropDuplicates([config.KEY]).withColumn("n", F.lit(1))
    requests = tables.read_raw(spark, data_dir, "prediction_log").distinct().groupBy(
        utc_day("requested_at").alias("day"), config.KEY).agg(F.count("*").alias("n"))
    scored = requests.join(applicants.drop("n"), config.KEY)
    return category_shift(level_shares(scored, columns, "n", ("day",)), level_shares(applicants, columns, "n"), ("day",))


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

_CATEGORIES = ", ".join(field.name for field in schemas.APPLICATIONS if field.dataType.simpleString() == "string")

CATEGORY_SHIFT_SQL = f"""
WITH people AS (SELECT DISTINCT sk_id_curr, {_CATEGORIES} FROM applications),
requests AS (
  SELECT CAST(r.requested_at AS DATE) AS day, p.* EXCLUDE (sk_id_curr)
  FROM (SELECT DISTINCT * FROM prediction_log) r JOIN people p USING (sk_id_curr)),
usual AS (
  SELECT name AS "column", level, count(*) / (SELECT count(*) FROM people) AS share
  FROM people UNPIVOT INCLUDE NULLS (level FOR name IN ({_CATEGORIES})) GROUP BY ALL),
found AS (
  SELECT day, name AS "column", level, count(*) AS n
  FROM requests UNPIVOT INCLUDE NULLS (level FOR name IN ({_CATEGORIES})) GROUP BY ALL),
days AS (SELECT day, count(*) AS n_requests FROM requests GROUP BY day),
every AS (SELECT d.day, d.n_requests, u."column", u.level, u.share FROM days d CROSS JOIN usual u)
SELECT e.day, e."column", e.n_requests, sum(abs(coalesce(f.n, 0) / e.n_requests - e.share)) / 2 AS shift
FROM every e LEFT JOIN found f ON f.day = e.day AND f."column" = e."column" AND f.level IS NOT DISTINCT FROM e.level
GROUP BY ALL"""
