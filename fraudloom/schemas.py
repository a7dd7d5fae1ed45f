"""Declared input schemas and ordered output columns for the detector and gold tables."""

from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY

RAW_TRANSACTIONS = {
    "transaction_id": "string",
    "user_id": "string",
    "txn_timestamp": "timestamp_ntz",
    "amount": "double",
    "merchant_name": "string",
    "merchant_category": "string",
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "is_fraud": "boolean",
    "fraud_type": "string",
    "ingested_at": "timestamp_ntz",
}

USER_PROFILES = {
    "user_id": "string",
    "home_city": "string",
    "home_country": "string",
    "home_lat": "double",
    "home_lon": "double",
    "avg_amount": "double",
    "std_amount": "double",
}

TRIAGE_DECISIONS = {
    "decision_id": "bigint",
    "transaction_id": "string",
    "disposition": "string",
    "decided_at": "timestamp_ntz",
    "analyst_id": "string",
    "analyst_notes": "string",
}

FRAUD_REPORTS = {
    "report_id": "bigint",
    "transaction_id": "string",
    "reported_at": "timestamp_ntz",
    "is_fraud": "boolean",
    "fraud_type": "string",
}

FEED_MESSAGES = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

SCORING_CONFIGS = {
    "config_name": "string",
    "weight_impossible_travel": "int",
    "weight_velocity_spike": "int",
    "weight_behavioral_drift": "int",
    "tier_critical": "int",
    "tier_high": "int",
    "tier_medium": "int",
}

PLACES = {
    "place_id": "bigint",
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

PLACE_PAIRS = {"pair_id": "bigint", "from_place_id": "bigint", "to_place_id": "bigint"}

INPUT_TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "user_profiles": USER_PROFILES,
    "triage_decisions": TRIAGE_DECISIONS,
    "fraud_reports": FRAUD_REPORTS,
    "feed_messages": FEED_MESSAGES,
    "scoring_configs": SCORING_CONFIGS,
    "places": PLACES,
    "place_pairs": PLACE_PAIRS,
}

# Column groups shared by several tables.
BASE_COLUMNS = ("transaction_id", "user_id", "transaction_timestamp", "amount")
MERCHANT_COLUMNS = ("merchant_name", "merchant_category")
LOCATION_COLUMNS = ("city", "country")
COORDINATE_COLUMNS = ("latitude", "longitude")
LABEL_COLUMNS = ("is_fraud", "fraud_type")
SCORE_LABEL_COLUMNS = ("labeled_fraud", "labeled_fraud_type")
PREDICTION_COLUMNS = ("risk_score", "risk_tier", "detected_fraud")
LAG_COLUMNS = (
    "prev_transaction_id",
    "prev_timestamp",
    "prev_city",
    "prev_latitude",
    "prev_longitude",
)
TRAVEL_METRICS = ("time_gap_hours", "distance_miles", "ground_speed_mph")
VELOCITY_METRICS = ("txn_count_60s", "amount_sum_60s", "amount_avg_60s")
BASELINE_METRICS = ("rolling_avg_30d", "rolling_std_30d", "txn_count_30d")

# The date of ``transaction_timestamp``. Spark's Parquet data skipping works on date columns, but not on timestamp_ntz.
DATE = "transaction_date"

# The metric that each detector compares with its threshold.
KEY_EVIDENCE_COLUMNS = ("ground_speed_mph", "txn_count_60s", "z_score")

# Each detector's output columns that are retained in the score table.
EVIDENCE_COLUMNS = {
    TRAVEL: ("ground_speed_mph", "distance_miles", "time_gap_hours", "prev_city"),
    VELOCITY: ("txn_count_60s", "amount_sum_60s"),
    DRIFT: ("z_score", "rolling_avg_30d", "rolling_std_30d"),
}
DETECTION_COLUMNS = (
    *FLAGS,
    *EVIDENCE_COLUMNS[TRAVEL],
    *EVIDENCE_COLUMNS[VELOCITY],
    *EVIDENCE_COLUMNS[DRIFT],
    *PREDICTION_COLUMNS,
)

PAYMENT_COLUMNS = (
    *BASE_COLUMNS,
    *MERCHANT_COLUMNS,
    *LOCATION_COLUMNS,
    *COORDINATE_COLUMNS,
)
TRANSACTION_COLUMNS = (*PAYMENT_COLUMNS, *LABEL_COLUMNS)

DETECTOR_TABLE_COLUMNS = {
    TRAVEL: (
        *BASE_COLUMNS,
        "merchant_category",
        *LOCATION_COLUMNS,
        *COORDINATE_COLUMNS,
        *LABEL_COLUMNS,
        *LAG_COLUMNS,
        *TRAVEL_METRICS,
        TRAVEL.flag,
    ),
    VELOCITY: (
        *BASE_COLUMNS,
        "merchant_category",
        *LOCATION_COLUMNS,
        *LABEL_COLUMNS,
        *VELOCITY_METRICS,
        VELOCITY.flag,
    ),
    DRIFT: (
        *BASE_COLUMNS,
        "merchant_category",
        *LOCATION_COLUMNS,
        *LABEL_COLUMNS,
        *BASELINE_METRICS,
        "z_score",
        DRIFT.flag,
    ),
}

RISK_SCORE_COLUMNS = (*PAYMENT_COLUMNS, *SCORE_LABEL_COLUMNS, *DETECTION_COLUMNS)

FRAUD_ATTRIBUTION_COLUMNS = (
    *PAYMENT_COLUMNS,
    "risk_score",
    "risk_tier",
    *FLAGS,
    "primary_fraud_attribution",
    *EVIDENCE_COLUMNS[TRAVEL],
    "txn_count_60s",
    "z_score",
    "rolling_avg_30d",
    *SCORE_LABEL_COLUMNS,
    "detection_accuracy",
)
