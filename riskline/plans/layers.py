"""Layer jobs: raw (bronze) tables to the silver layer and the gold feature table.

* Silver applicants: low-signal columns dropped, NaN read as NULL, missing external
  scores flagged and filled with their median, missing categories filled with defaults.
* Silver history: the credit-bureau history rolled up to one row per applicant.
* Gold: silver applicants with their roll-up attached and a no-history flag.

Written tables live under the session's shared checkpoint folder, named after the state of
the input files, so later jobs and later runs read a layer instead of computing it again,
until the input changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import double_columns, normalize_nan
from riskline.operators import clean, history
from riskline.sources import store, tables


def clean_applications(raw: DataFrame, medians: dict[str, float | None] | None = None,
                       fit_on: DataFrame | None = None) -> DataFrame:
    """Silver applicants from raw rows (see module doc). Medians are fitted on ``fit_on``
    (default: all rows, as the layer job does) unless given. The fill value is the exact
    lower median: an observed value at the middle rank, so well inside the 1% rank bound,
    and independent of how the rows are partitioned."""
    df = clean.drop_columns(raw, config.LOW_SIGNAL_COLUMNS)
    df = normalize_nan(df, double_columns(df))
    df = clean.flag_missing(df, config.MEDIAN_IMPUTED)
    if medians is None:
        source = clean.drop_columns(fit_on, config.LOW_SIGNAL_COLUMNS) if fit_on is not None else df
        medians = clean.median_values(source, config.MEDIAN_IMPUTED, rel_error=0)
    df = clean.impute_values(df, medians)
    return clean.fill_constants(df, config.CATEGORY_DEFAULTS)


def rollup_bureau(raw_bureau: DataFrame) -> DataFrame:
    """Silver history roll-up: one row per applicant id found in the history."""
    return history.rollup_history(raw_bureau)


def to_gold(silver_applications: DataFrame, silver_rollup: DataFrame) -> DataFrame:
    return history.attach_history(silver_applications, silver_rollup, fill_cols=config.HISTORY_COLUMNS)


# --- jobs -------------------------------------------------------------------------------

ROW_ID = "_row_id"


def _raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applicants with a row identity made from their values. It travels into silver and
    gold, so splits and training order can be reproduced."""
    return tables.read_raw_with_row_id(spark, data_dir, "applications", ROW_ID)


def _silver_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.stored_table(spark, store.result_path(spark, data_dir, "silver", "applications", inputs=("applications",)),
                              lambda: clean_applications(_raw_applications(spark, data_dir)))


def bronze_to_silver_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw applicant table and write the silver applicant table. Unchanged input
    is not written again."""
    return _silver_applications(spark, data_dir).drop(ROW_ID)


def bronze_to_silver_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the raw credit history up per applicant and write the silver roll-up. Unchanged
    input is not written again."""
    return store.stored_table(spark, store.result_path(spark, data_dir, "silver", "bureau", inputs=("bureau",)),
                              lambda: rollup_bureau(tables.read_raw(spark, data_dir, "bureau")))


def silver_to_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two silver tables into the gold feature table and write it."""
    return store.stored_table(spark, store.result_path(spark, data_dir, "gold"), lambda: to_gold(
        _silver_applications(spark, data_dir), bronze_to_silver_bureau(spark, data_dir))).drop(ROW_ID)


def raw_to_gold_features(spark: SparkSession, data_dir: str, write_silver: bool = False) -> DataFrame:
    """Raw tables to the gold feature table in one session; silver writes are optional."""
    if write_silver:
        return silver_to_gold_features(spark, data_dir)
    return gold_table(spark, data_dir)


def gold_table(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    """The gold table of this input as it is now: read if a run has written it, else built.

    With ``with_row_id`` the raw applicant row identity ``_row_id`` is kept.
    """
    df = store.stored_table(spark, store.result_path(spark, data_dir, "gold"), lambda: to_gold(
        clean_applications(_raw_applications(spark, data_dir)), rollup_bureau(tables.read_raw(spark, data_dir, "bureau"))))
    return df if with_row_id else df.drop(ROW_ID)


# --- reports on the layers ---------------------------------------------------------------

def drop_low_signal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants without the low-signal columns; every row and other column unchanged."""
    return clean.drop_columns(tables.read_raw(spark, data_dir, "applications"), config.LOW_SIGNAL_COLUMNS)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant row: whether each external score is missing (NULL or NaN)."""
    apps = tables.read_raw(spark, data_dir, "applications")
    return apps.select(config.KEY, *[clean.missing_flag(c).alias(f"{c}_missing") for c in config.MEDIAN_IMPUTED])


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """External scores with missing values filled by the column's approximate median."""
    apps = tables.read_raw(spark, data_dir, "applications").select(config.KEY, *config.MEDIAN_IMPUTED)
    return clean.impute_median(apps, config.MEDIAN_IMPUTED, rel_error=0)


def fill_category_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing housing, occupation and companion categories filled with their defaults."""
    apps = tables.read_raw(spark, data_dir, "applications").select(config.KEY, *config.CATEGORY_DEFAULTS)
    return clean.fill_constants(apps, config.CATEGORY_DEFAULTS)


def active_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of currently active credits (status compared exactly)."""
    return clean.active_credits(tables.read_raw(spark, data_dir, "bureau"))


def active_credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in the history: active credits with a known credit id."""
    return history.active_credit_count(tables.read_raw(spark, data_dir, "bureau"))


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of applicants with and without any credit-bureau history."""
    known = tables.read_raw(spark, data_dir, "bureau").select(config.KEY).distinct().withColumn("known", F.lit(0))
    applicants = tables.read_raw(spark, data_dir, "applications").select(config.KEY, config.LABEL).join(known, config.KEY, "left")
    return (applicants.groupBy(F.coalesce("known", F.lit(1)).alias(config.HISTORY_MISSING))
            .agg(F.count("*").alias("applicants"), F.sum(config.LABEL).cast("long").alias("defaults"))
            .withColumn("default_rate", F.try_divide(F.col("defaults").cast("double"), F.col("applicants")))
            .orderBy(config.HISTORY_MISSING))


# --- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs ----------------

_DROPPED_PRESENT = ("own_car_age, apartments_avg, basementarea_avg, years_beginexpluatation_avg, years_build_avg, "
                    "floorsmax_avg, livingarea_avg, totalarea_mode, fondkapremont_mode, amt_req_credit_bureau_hour, "
                    "amt_req_credit_bureau_day, amt_req_credit_bureau_week, amt_req_credit_bureau_mon, "
                    "amt_req_credit_bureau_qrt, amt_req_credit_bureau_year")

APPLICANTS_WITHOUT_LOW_SIGNAL_SQL = f"SELECT * EXCLUDE ({_DROPPED_PRESENT}) FROM applications"

EXTERNAL_SCORE_MISSING_FLAGS_SQL = """
SELECT sk_id_curr,
       CASE WHEN ext_source_1 IS NULL OR isnan(ext_source_1) THEN 1 ELSE 0 END::INT AS ext_source_1_missing,
       CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) THEN 1 ELSE 0 END::INT AS ext_source_3_missing
FROM applications
"""

CATEGORY_DEFAULT_FILL_SQL = """
SELECT sk_id_curr,
       coalesce(housetype_mode, 'Desconocido') AS housetype_mode,
       coalesce(wallsmaterial_mode, 'Desconocido') AS wallsmaterial_mode,
       coalesce(emergencystate_mode, 'Desconocido') AS emergencystate_mode,
       coalesce(occupation_type, 'Desconocido') AS occupation_type,
       coalesce(name_type_suite, 'Unaccompanied') AS name_type_suite
FROM applications
"""

ACTIVE_CREDIT_ROWS_SQL = "SELECT * FROM bureau WHERE credit_active = 'Active'"

ACTIVE_CREDIT_COUNT_SQL = """
SELECT sk_id_curr, count(CASE WHEN credit_active = 'Active' THEN sk_id_bureau END) AS active_count
FROM bureau GROUP BY sk_id_curr
"""

HISTORY_ROLLUP_SQL = """
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_credit_count,
       max(credit_day_overdue) AS bureau_days_overdue_max,
       avg(credit_day_overdue) AS bureau_days_overdue_mean,
       sum(amt_credit_sum) AS bureau_credit_sum_total,
       sum(amt_credit_sum_debt) AS bureau_credit_sum_debt,
       sum(amt_credit_sum_overdue) AS bureau_credit_sum_overdue,
       sum(cnt_credit_prolong)::BIGINT AS bureau_credit_prolong_sum,
       count(CASE WHEN credit_active = 'Active' THEN sk_id_bureau END) AS bureau_active_count
FROM bureau GROUP BY sk_id_curr
"""

DEFAULT_RATE_BY_HISTORY_SQL = """
WITH seen AS (SELECT DISTINCT sk_id_curr FROM bureau)
SELECT (CASE WHEN s.sk_id_curr IS NULL THEN 1 ELSE 0 END)::INT AS bureau_history_missing,
       count(*) AS applicants,
       sum(a.target)::BIGINT AS defaults,
       sum(a.target)::DOUBLE / count(*) AS default_rate
FROM applications a LEFT JOIN seen s ON a.sk_id_curr = s.sk_id_curr
GROUP BY 1
"""


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _median(c: str) -> str:
    return f"(SELECT quantile_disc({_clean(c)}, 0.5) FROM applications)"


_DOUBLE_KEPT = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "region_population_relative",
                "days_registration", "cnt_fam_members", "ext_source_2", "days_last_phone_change",
                "obs_30_cnt_social_circle"]

SILVER_APPLICANTS_SQL = f"""
SELECT * EXCLUDE ({_DROPPED_PRESENT})
    REPLACE ({", ".join(f"{_clean(c)} AS {c}" for c in _DOUBLE_KEPT)},
             coalesce({_clean("ext_source_1")}, {_median("ext_source_1")}) AS ext_source_1,
             coalesce({_clean("ext_source_3")}, {_median("ext_source_3")}) AS ext_source_3,
             coalesce(housetype_mode, 'Desconocido') AS housetype_mode,
             coalesce(wallsmaterial_mode, 'Desconocido') AS wallsmaterial_mode,
             coalesce(emergencystate_mode, 'Desconocido') AS emergencystate_mode,
             coalesce(occupation_type, 'Desconocido') AS occupation_type,
             coalesce(name_type_suite, 'Unaccompanied') AS name_type_suite),
  CASE WHEN ext_source_1 IS NULL OR isnan(ext_source_1) THEN 1 ELSE 0 END::INT AS ext_source_1_missing,
  CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) THEN 1 ELSE 0 END::INT AS ext_source_3_missing
FROM applications
"""

GOLD_FEATURES_SQL = f"""
WITH s AS ({SILVER_APPLICANTS_SQL}), r AS ({HISTORY_ROLLUP_SQL})
SELECT s.*,
       coalesce(r.bureau_credit_count, 0) AS bureau_credit_count,
       coalesce(r.bureau_days_overdue_max, 0) AS bureau_days_overdue_max,
       coalesce(r.bureau_days_overdue_mean, 0) AS bureau_days_overdue_mean,
       coalesce(r.bureau_credit_sum_total, 0) AS bureau_credit_sum_total,
       coalesce(r.bureau_credit_sum_debt, 0) AS bureau_credit_sum_debt,
       coalesce(r.bureau_credit_sum_overdue, 0) AS bureau_credit_sum_overdue,
       coalesce(r.bureau_credit_prolong_sum, 0) AS bureau_credit_prolong_sum,
       coalesce(r.bureau_active_count, 0) AS bureau_active_count,
       (CASE WHEN r.sk_id_curr IS NULL THEN 1 ELSE 0 END)::INT AS bureau_history_missing
FROM s LEFT JOIN r ON s.sk_id_curr = r.sk_id_curr
"""

MEDIAN_IMPUTATION_SQL = f"""
SELECT sk_id_curr,
       coalesce({_clean("ext_source_1")}, {_median("ext_source_1")}) AS ext_source_1,
       coalesce({_clean("ext_source_3")}, {_median("ext_source_3")}) AS ext_source_3
FROM applications
"""
