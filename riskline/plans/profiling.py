"""Profiling jobs over the raw applicant table: what is missing, what carries signal,
how the classes balance, and how rare organisation types are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import double_columns, numeric_columns, string_columns
from riskline.operators import clean, profile
from riskline.sources import schemas, tables


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw(spark, data_dir, "applications")


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every applicant column."""
    return profile.missingness(_apps(spark, data_dir))


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median (within 1% in rank) of every double applicant column, one pass."""
    apps = _apps(spark, data_dir)
    return clean.approx_medians(apps, double_columns(apps))


def column_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of every double applicant column."""
    apps = _apps(spark, data_dir)
    return clean.exact_lower_medians(apps, double_columns(apps))


def numeric_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric applicant column with the default label."""
    apps = _apps(spark, data_dir)
    return profile.numeric_signal(apps, numeric_columns(apps, exclude=(config.KEY, config.LABEL)))


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per level of each categorical applicant column, and its gap."""
    apps = _apps(spark, data_dir)
    return profile.category_signal(apps, string_columns(apps))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate of the label and the negatives-to-positives class weight."""
    return profile.class_balance(_apps(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, mean, deviation, min and max of every numeric applicant column."""
    apps = _apps(spark, data_dir)
    return profile.feature_profile(apps, numeric_columns(apps, exclude=(config.KEY, config.LABEL)))


def rare_level_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation types under 1% of applicants merged into 'Other'."""
    apps = _apps(spark, data_dir).select(config.KEY, "organization_type")
    return profile.group_rare(apps, "organization_type")


def default_rate_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per organisation type after rare types are merged."""
    apps = _apps(spark, data_dir).select("organization_type", config.LABEL)
    grouped = profile.group_rare(apps, "organization_type")
    return (grouped.groupBy("organization_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(config.LABEL).cast("long").alias("defaults"))
            .withColumn("default_rate", F.col("defaults").cast("double") / F.col("n_rows")))


def bureau_missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every credit-history column."""
    return profile.missingness(tables.read_raw(spark, data_dir, "bureau"))


def credit_status_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and applicants per exact credit-status text, and whether the text is a
    variant of the active status (equal after trimming and lower-casing, but not exact),
    which the exact match of the roll-up does not count."""
    bureau = tables.read_raw(spark, data_dir, "bureau")
    status = F.col("credit_active")
    variant = (F.lower(F.trim(status)) == F.lit(config.ACTIVE_STATUS.lower())) & (status != F.lit(config.ACTIVE_STATUS))
    return bureau.groupBy(status.alias("credit_active")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sk_id_curr").alias("n_applicants"),
        F.coalesce(F.first(variant), F.lit(False)).alias("active_variant"))


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

def _fields(kinds: tuple[str, ...]) -> list[tuple[str, str]]:
    out = []
    for f in schemas.APPLICATIONS.fields:
        kind = f.dataType.simpleString()
        if kind in kinds:
            out.append((f.name, kind))
    return out


def _missing(c: str, kind: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if kind == "double" else f"({c} IS NULL)"


def _val(c: str, kind: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if kind == "double" else f"{c}::DOUBLE"


_ALL = _fields(("bigint", "int", "double", "string"))
_DOUBLES = _fields(("double",))
_NUMERIC = [(c, k) for c, k in _fields(("bigint", "int", "double")) if c not in (config.KEY, config.LABEL)]
_STRINGS = _fields(("string",))

MISSINGNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {_missing(c, k)}) AS n_missing, "
    f"count(*) FILTER (WHERE {_missing(c, k)})::DOUBLE / count(*) AS share FROM applications" for c, k in _ALL)

EXACT_LOWER_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS n_values, quantile_disc(v, 0.5) AS median "
    f"FROM (SELECT {_val(c, k)} AS v FROM applications)" for c, k in _DOUBLES)

LABEL_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(x) AS n_pairs, "
    f"CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
    f"THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation "
    f"FROM (SELECT CASE WHEN target IS NOT NULL THEN {_val(c, k)} END AS x, "
    f"CASE WHEN {_val(c, k)} IS NOT NULL THEN target::DOUBLE END AS y FROM applications)" for c, k in _NUMERIC)

CATEGORY_DEFAULT_RATES_SQL = "WITH lv AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS level, count(*) AS n_rows, sum(target)::BIGINT AS defaults "
    f"FROM applications GROUP BY {c}" for c, _ in _STRINGS) + """)
SELECT "column", level, n_rows, defaults, defaults::DOUBLE / n_rows AS default_rate,
       defaults::DOUBLE / n_rows - (SELECT avg(target::DOUBLE) FROM applications) AS gap
FROM lv"""

CLASS_BALANCE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE target = 0) AS negatives,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS positive_rate,
       CASE WHEN count(*) FILTER (WHERE target = 1) > 0
            THEN (count(*) FILTER (WHERE target = 0))::DOUBLE / count(*) FILTER (WHERE target = 1) END AS pos_weight
FROM applications WHERE target IS NOT NULL
"""

_POS = {f.name: i for i, f in enumerate(schemas.APPLICATIONS.fields)}

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_POS[c]}::INT AS position, count(v) AS n_present, "
    f"count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_pop(v) AS std_dev, min(v) AS min, max(v) AS max "
    f"FROM (SELECT {_val(c, k)} AS v FROM applications)" for c, k in _NUMERIC)

RARE_ORGANIZATION_GROUPING_SQL = """
WITH kept AS (
  SELECT organization_type FROM applications WHERE organization_type IS NOT NULL
  GROUP BY organization_type HAVING count(*)::DOUBLE / (SELECT count(*) FROM applications) >= 0.01)
SELECT a.sk_id_curr,
       CASE WHEN a.organization_type IS NULL THEN NULL
            WHEN k.organization_type IS NOT NULL THEN a.organization_type ELSE 'Other' END AS organization_type
FROM applications a LEFT JOIN kept k ON a.organization_type = k.organization_type
"""

DEFAULT_RATE_BY_ORGANIZATION_SQL = """
WITH kept AS (
  SELECT organization_type FROM applications WHERE organization_type IS NOT NULL
  GROUP BY organization_type HAVING count(*)::DOUBLE / (SELECT count(*) FROM applications) >= 0.01),
g AS (
  SELECT CASE WHEN a.organization_type IS NULL THEN NULL
              WHEN k.organization_type IS NOT NULL THEN a.organization_type ELSE 'Other' END AS organization_type,
         a.target
  FROM applications a LEFT JOIN kept k ON a.organization_type = k.organization_type)
SELECT organization_type, count(*) AS n_rows, sum(target)::BIGINT AS defaults,
       sum(target)::DOUBLE / count(*) AS default_rate
FROM g GROUP BY organization_type
"""

_BUREAU = [(f.name, f.dataType.simpleString()) for f in schemas.BUREAU.fields]

BUREAU_MISSINGNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {_missing(c, k)}) AS n_missing, "
    f"count(*) FILTER (WHERE {_missing(c, k)})::DOUBLE / count(*) AS share FROM bureau" for c, k in _BUREAU)

CREDIT_STATUS_LEVELS_SQL = """
SELECT credit_active, count(*) AS n_rows, count(DISTINCT sk_id_curr) AS n_applicants,
       coalesce(lower(trim(credit_active)) = 'active' AND credit_active <> 'Active', false) AS active_variant
FROM bureau GROUP BY credit_active
"""
