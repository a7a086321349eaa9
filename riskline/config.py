"""Constants of the scoring workload: column lists, fill values and thresholds."""

from __future__ import annotations

# Low-signal applicant columns removed before modelling (car age, building statistics,
# the housing fund mode and the six credit-bureau request counts), as named in the raw
# data dictionary. Matching is case-insensitive; names absent from a table are ignored.
LOW_SIGNAL_COLUMNS = [
    'OWN_CAR_AGE', 'APARTMENTS_AVG', 'BASEMENTAREA_AVG', 'YEARS_BUILD_AVG',
    'COMMONAREA_AVG', 'ELEVATORS_AVG', 'ENTRANCES_AVG', 'FLOORSMIN_AVG',
    'LANDAREA_AVG', 'LIVINGAPARTMENTS_AVG', 'LIVINGAREA_AVG',
    'NONLIVINGAPARTMENTS_AVG', 'NONLIVINGAREA_AVG', 'APARTMENTS_MODE',
    'BASEMENTAREA_MODE', 'YEARS_BUILD_MODE', 'COMMONAREA_MODE',
    'ELEVATORS_MODE', 'ENTRANCES_MODE', 'FLOORSMIN_MODE', 'LANDAREA_MODE',
    'LIVINGAPARTMENTS_MODE', 'LIVINGAREA_MODE', 'NONLIVINGAPARTMENTS_MODE',
    'NONLIVINGAREA_MODE', 'APARTMENTS_MEDI', 'BASEMENTAREA_MEDI',
    'YEARS_BUILD_MEDI', 'COMMONAREA_MEDI', 'ELEVATORS_MEDI',
    'ENTRANCES_MEDI', 'FLOORSMIN_MEDI', 'LANDAREA_MEDI',
    'LIVINGAPARTMENTS_MEDI', 'LIVINGAREA_MEDI', 'NONLIVINGAPARTMENTS_MEDI',
    'NONLIVINGAREA_MEDI', 'FONDKAPREMONT_MODE',
    'FLOORSMAX_AVG', 'FLOORSMAX_MODE', 'FLOORSMAX_MEDI',
    'YEARS_BEGINEXPLUATATION_AVG', 'YEARS_BEGINEXPLUATATION_MODE',
    'YEARS_BEGINEXPLUATATION_MEDI', 'TOTALAREA_MODE',
    'AMT_REQ_CREDIT_BUREAU_HOUR', 'AMT_REQ_CREDIT_BUREAU_DAY',
    'AMT_REQ_CREDIT_BUREAU_WEEK', 'AMT_REQ_CREDIT_BUREAU_MON',
    'AMT_REQ_CREDIT_BUREAU_QRT', 'AMT_REQ_CREDIT_BUREAU_YEAR',
]

KEY = "sk_id_curr"
LABEL = "target"

# External scores that are flagged when missing and then filled with their median.
MEDIAN_IMPUTED = ["ext_source_1", "ext_source_3"]

# Fill values for missing categories: "Desconocido" (Spanish for "unknown") for the
# housing and occupation columns, "Unaccompanied" for the companion column.
UNKNOWN_LEVEL = "Desconocido"
CATEGORY_DEFAULTS = {
    "housetype_mode": UNKNOWN_LEVEL,
    "wallsmaterial_mode": UNKNOWN_LEVEL,
    "emergencystate_mode": UNKNOWN_LEVEL,
    "occupation_type": UNKNOWN_LEVEL,
    "name_type_suite": "Unaccompanied",
}

# The credit-status value that marks an open credit; compared exactly.
ACTIVE_STATUS = "Active"

# Roll-up of the credit-bureau history: output column -> (aggregate, input column).
HISTORY_AGGREGATES = [
    ("bureau_credit_count", "count", "sk_id_bureau"),
    ("bureau_days_overdue_max", "max", "credit_day_overdue"),
    ("bureau_days_overdue_mean", "avg", "credit_day_overdue"),
    ("bureau_credit_sum_total", "sum", "amt_credit_sum"),
    ("bureau_credit_sum_debt", "sum", "amt_credit_sum_debt"),
    ("bureau_credit_sum_overdue", "sum", "amt_credit_sum_overdue"),
    ("bureau_credit_prolong_sum", "sum", "cnt_credit_prolong"),
]
ACTIVE_COUNT = "bureau_active_count"
HISTORY_COLUMNS = [name for name, _, _ in HISTORY_AGGREGATES] + [ACTIVE_COUNT]
HISTORY_MISSING = "bureau_history_missing"

# Median accuracy: the imputed value is an observed value within 1% in rank.
MEDIAN_RELATIVE_ERROR = 0.01

# Rare organisation types (under 1% of rows) are merged into this level.
RARE_SHARE = 0.01
OTHER_LEVEL = "Other"

# Model: boosted trees with logistic loss.
GBT_MAX_DEPTH = 5
GBT_STEP_SIZE = 0.05
GBT_ROUNDS = 200
GBT_SEED = 42

# Split and decisions.
TEST_SIZE = 0.2
SPLIT_SEED = 42
RISK_THRESHOLD = 0.5  # inclusive: p >= 0.5 is high risk
MIN_AUC = 0.70  # inclusive quality gate
PASSED_STATUS = "PendingManualApproval"
REJECTED_STATUS = "Rejected"
PARITY_TOLERANCE = 1e-4  # strict: |a - b| < 1e-4 is a match

# Drift monitoring.
Z_THRESHOLD = 3.0  # strict: z > 3 is drift
MAX_CAPTURE_AGE_HOURS = 2  # a capture older than this at check time is ignored
CAPTURE_SUFFIX = ".jsonl"

# Scoring paths of the request log.
ENDPOINT = "endpoint"
API = "api"
