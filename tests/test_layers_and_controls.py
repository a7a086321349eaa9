"""Jobs whose output depends on approximate medians: everything but the filled medians
must equal exact SQL, and each median must be an observed value within 1% in rank."""

import math

from pyspark.sql import functions as F

from riskline.plans import layers
from tests import oracle

SILVER_SQL = """
SELECT * EXCLUDE (own_car_age, apartments_avg, basementarea_avg, years_beginexpluatation_avg, years_build_avg,
                  floorsmax_avg, livingarea_avg, totalarea_mode, fondkapremont_mode, amt_req_credit_bureau_hour,
                  amt_req_credit_bureau_day, amt_req_credit_bureau_week, amt_req_credit_bureau_mon,
                  amt_req_credit_bureau_qrt, amt_req_credit_bureau_year)
    REPLACE (
      CASE WHEN isnan(amt_income_total) THEN NULL ELSE amt_income_total END AS amt_income_total,
      CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS amt_credit,
      CASE WHEN isnan(amt_annuity) THEN NULL ELSE amt_annuity END AS amt_annuity,
      CASE WHEN isnan(amt_goods_price) THEN NULL ELSE amt_goods_price END AS amt_goods_price,
      CASE WHEN isnan(region_population_relative) THEN NULL ELSE region_population_relative END
        AS region_population_relative,
      CASE WHEN isnan(days_registration) THEN NULL ELSE days_registration END AS days_registration,
      CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END AS cnt_fam_members,
      coalesce(CASE WHEN isnan(ext_source_1) THEN NULL ELSE ext_source_1 END, {m1}) AS ext_source_1,
      CASE WHEN isnan(ext_source_2) THEN NULL ELSE ext_source_2 END AS ext_source_2,
      coalesce(CASE WHEN isnan(ext_source_3) THEN NULL ELSE ext_source_3 END, {m3}) AS ext_source_3,
      coalesce(housetype_mode, 'Desconocido') AS housetype_mode,
      coalesce(wallsmaterial_mode, 'Desconocido') AS wallsmaterial_mode,
      coalesce(emergencystate_mode, 'Desconocido') AS emergencystate_mode,
      coalesce(occupation_type, 'Desconocido') AS occupation_type,
      coalesce(name_type_suite, 'Unaccompanied') AS name_type_suite,
      CASE WHEN isnan(days_last_phone_change) THEN NULL ELSE days_last_phone_change END AS days_last_phone_change,
      CASE WHEN isnan(obs_30_cnt_social_circle) THEN NULL ELSE obs_30_cnt_social_circle END
        AS obs_30_cnt_social_circle),
  CASE WHEN ext_source_1 IS NULL OR isnan(ext_source_1) THEN 1 ELSE 0 END::INT AS ext_source_1_missing,
  CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) THEN 1 ELSE 0 END::INT AS ext_source_3_missing
FROM applications
"""


def _filled_median(silver, col):
    values = {r[col] for r in silver.where(F.col(f"{col}_missing") == 1).select(col).distinct().collect()}
    assert len(values) <= 1
    return values.pop() if values else None


def _within_rank_bound(data_dir, col, m):
    con = oracle.duck(data_dir)
    n, lo, hi = con.execute(
        f"SELECT count(v), count(v) FILTER (WHERE v < {m}), count(v) FILTER (WHERE v <= {m}) "
        f"FROM (SELECT CASE WHEN NOT isnan({col}) THEN {col} END AS v FROM applications)").fetchone()
    middle = math.ceil(n / 2)
    # Some rank r with lo < r <= hi (the value's ranks) lies within 1% of n from the middle.
    return hi >= middle - 0.01 * n and lo + 1 <= middle + 0.01 * n and hi > lo


def test_silver_applications(spark, sf01):
    silver = layers.bronze_to_silver_applications(spark, sf01)
    m1, m3 = _filled_median(silver, "ext_source_1"), _filled_median(silver, "ext_source_3")
    assert _within_rank_bound(sf01, "ext_source_1", m1) and _within_rank_bound(sf01, "ext_source_3", m3)
    oracle.assert_matches(silver, sf01, SILVER_SQL.format(m1=repr(m1), m3=repr(m3)))


def test_gold_attaches_history(spark, sf01):
    gold = layers.raw_to_gold_features(spark, sf01)
    silver = layers.bronze_to_silver_applications(spark, sf01)
    assert gold.count() == silver.count()
    con = oracle.duck(sf01)
    no_history = con.execute("SELECT count(*) FROM applications a WHERE NOT EXISTS "
                             "(SELECT 1 FROM bureau b WHERE b.sk_id_curr = a.sk_id_curr)").fetchone()[0]
    assert gold.where("bureau_history_missing = 1").count() == no_history
    nulls = gold.select([F.count_if(F.col(c).isNull()).alias(c) for c in
                         ["bureau_credit_count", "bureau_credit_sum_debt", "bureau_active_count"]]).first()
    assert all(v == 0 for v in nulls)


def test_gold_split_is_exact_and_repeatable(spark, sf01):
    from riskline.plans import training
    first = training.stratified_split(spark, sf01)
    counts = {r["target"]: r["count"] for r in first.groupBy("target").count().collect()}
    got = {r["target"]: r["count"] for r in first.where("split = 'test'").groupBy("target").count().collect()}
    total, size = sum(counts.values()), -(-sum(counts.values()) // 5)
    assert sum(got.values()) == size
    assert all(abs(got[label] - size * n / total) < 1 for label, n in counts.items())
    again = training.stratified_split(spark, sf01).repartition(5)
    assert first.where("split = 'test'").exceptAll(again.where("split = 'test'")).count() == 0
