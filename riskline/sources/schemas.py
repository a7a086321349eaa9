"""Declared schemas of the raw inputs, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPLICATIONS = _struct([
    ("sk_id_curr", _L), ("target", _I), ("name_contract_type", _S), ("code_gender", _S),
    ("flag_own_car", _S), ("flag_own_realty", _S), ("cnt_children", _I), ("amt_income_total", _D),
    ("amt_credit", _D), ("amt_annuity", _D), ("amt_goods_price", _D), ("name_type_suite", _S),
    ("name_income_type", _S), ("name_education_type", _S), ("name_family_status", _S),
    ("name_housing_type", _S), ("region_population_relative", _D), ("days_birth", _I),
    ("days_employed", _I), ("days_registration", _D), ("days_id_publish", _I), ("own_car_age", _D),
    ("flag_mobil", _I), ("cnt_fam_members", _D), ("region_rating_client", _I), ("occupation_type", _S),
    ("organization_type", _S), ("ext_source_1", _D), ("ext_source_2", _D), ("ext_source_3", _D),
    ("apartments_avg", _D), ("basementarea_avg", _D), ("years_beginexpluatation_avg", _D),
    ("years_build_avg", _D), ("floorsmax_avg", _D), ("livingarea_avg", _D), ("totalarea_mode", _D),
    ("fondkapremont_mode", _S), ("housetype_mode", _S), ("wallsmaterial_mode", _S),
    ("emergencystate_mode", _S), ("amt_req_credit_bureau_hour", _D), ("amt_req_credit_bureau_day", _D),
    ("amt_req_credit_bureau_week", _D), ("amt_req_credit_bureau_mon", _D),
    ("amt_req_credit_bureau_qrt", _D), ("amt_req_credit_bureau_year", _D),
    ("days_last_phone_change", _D), ("obs_30_cnt_social_circle", _D),
])

BUREAU = _struct([
    ("sk_id_curr", _L), ("sk_id_bureau", _L), ("credit_active", _S), ("credit_currency", _S),
    ("days_credit", _I), ("credit_day_overdue", _I), ("days_credit_enddate", _D),
    ("days_enddate_fact", _D), ("amt_credit_max_overdue", _D), ("cnt_credit_prolong", _I),
    ("amt_credit_sum", _D), ("amt_credit_sum_debt", _D), ("amt_credit_sum_limit", _D),
    ("amt_credit_sum_overdue", _D), ("credit_type", _S), ("days_credit_update", _I), ("amt_annuity", _D),
])

PREVIOUS_APPLICATIONS = _struct([
    ("sk_id_prev", _L), ("sk_id_curr", _L), ("name_contract_type", _S), ("name_contract_status", _S), ("amt_application", _D),
    ("amt_credit", _D), ("cnt_payment", _D), ("days_decision", _I),
])

POS_CASH_BALANCE = _struct([
    ("sk_id_prev", _L), ("sk_id_curr", _L), ("months_balance", _I), ("cnt_instalment", _D), ("cnt_instalment_future", _D),
    ("name_contract_status", _S), ("sk_dpd", _I), ("sk_dpd_def", _I),
])

_ENDPOINT_IO = _struct([("observed_content_type", _S), ("mode", _S), ("data", _S), ("encoding", _S)])

CAPTURE_LOG = _struct([
    ("event_id", _S), ("capture_file", _S), ("file_modified", _TS),
    ("event_metadata", _struct([("event_id", _S), ("inference_time", _TS)])),
    ("capture_data", _struct([("endpoint_input", _ENDPOINT_IO), ("endpoint_output", _ENDPOINT_IO)])),
    ("event_version", _S),
])

CAPTURE_STORE = _struct([("line_id", _L), ("capture_file", _S), ("file_modified", _TS), ("line", _S)])

# One JSON line as the scorer's capture writes it (camelCase keys).
_CAPTURE_IO_JSON = _struct([("observedContentType", _S), ("mode", _S), ("data", _S), ("encoding", _S)])
CAPTURE_JSON_LINE = _struct([
    ("captureData", _struct([("endpointInput", _CAPTURE_IO_JSON), ("endpointOutput", _CAPTURE_IO_JSON)])),
    ("eventMetadata", _struct([("eventId", _S), ("inferenceTime", _TS)])),
    ("eventVersion", _S),
])

PREDICTION_LOG = _struct([
    ("request_id", _S), ("scorer", _S), ("sk_id_curr", _L), ("requested_at", _TS),
    ("http_status", _I), ("probability", _D), ("latency_ms", _D), ("model_version", _S),
])

NUMERICAL_STATISTICS = _struct([
    ("num_present", _L), ("num_missing", _L), ("mean", _D), ("sum", _D), ("std_dev", _D),
    ("min", _D), ("max", _D),
])
BASELINE_FEATURE = _struct([("name", _S), ("inferred_type", _S), ("numerical_statistics", NUMERICAL_STATISTICS)])
BASELINE_STATS = _struct([
    ("baseline_id", _S), ("created_at", _TS), ("item_count", _L),
    ("features", T.ArrayType(BASELINE_FEATURE, True)),
])

RAW_TABLES = {
    "applications": APPLICATIONS,
    "bureau": BUREAU,
    "previous_applications": PREVIOUS_APPLICATIONS,
    "pos_cash_balance": POS_CASH_BALANCE,
    "capture_log": CAPTURE_LOG,
    "capture_store": CAPTURE_STORE,
    "prediction_log": PREDICTION_LOG,
    "baseline_stats": BASELINE_STATS,
}
