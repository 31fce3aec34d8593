"""Fraud record schema, input datasets and decision thresholds."""

from __future__ import annotations

from millrace.sources.datasets import Dataset
from millrace.sources.topics import MESSAGE_COLUMNS

# Model features and their data types, in message schema order.
FEATURES = {
    "income": "double",
    "name_email_similarity": "double",
    "prev_address_months_count": "double",
    "current_address_months_count": "double",
    "customer_age": "double",
    "days_since_request": "double",
    "intended_balcon_amount": "double",
    "payment_type": "string",
    "zip_count_4w": "double",
    "velocity_6h": "double",
    "velocity_24h": "double",
    "velocity_4w": "double",
    "bank_branch_count_8w": "double",
    "date_of_birth_distinct_emails_4w": "double",
    "employment_status": "string",
    "credit_risk_score": "double",
    "email_is_free": "int",
    "housing_status": "string",
    "phone_home_valid": "int",
    "phone_mobile_valid": "int",
    "bank_months_count": "double",
    "has_other_cards": "int",
    "proposed_credit_limit": "double",
    "foreign_request": "int",
    "source": "string",
    "session_length_in_minutes": "double",
    "device_os": "string",
    "keep_alive_session": "int",
    "device_distinct_emails_8w": "double",
    "device_fraud_count": "double",
    "month": "int",
}
CATEGORICAL = tuple(
    name for name, dtype in FEATURES.items() if dtype == "string" or name == "month"
)
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)

# Record schema: label (1 = fraud), features, producer event time (epoch seconds) and source feed.
FIELDS = {
    "fraud_bool": "int",
    **FEATURES,
    "event_time": "double",
    "source_id": "string",
}

# A score above FLAG_THRESHOLD flags a transaction; a score above ALERT_THRESHOLD raises an alert.
FLAG_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.8

UNKNOWN_SOURCE = "SRC"

MESSAGES = Dataset("fraud_messages", MESSAGE_COLUMNS)
TRANSACTIONS = Dataset(
    "fraud_transactions",
    {
        "txn_id": "bigint",
        "received_at": "timestamp",
        "user_id": "string",
        "device_id": "string",
        "event_type": "string",
        **FIELDS,
    },
)
MODEL = Dataset(
    "fraud_model",
    {
        "feature": "string",
        "feature_no": "int",
        "center": "double",
        "spread": "double",
        "weight": "double",
        "categories": "array<string>",
    },
)
RULES = Dataset(
    "fraud_rules",
    {
        "rule_id": "string",
        "rule_no": "int",
        "feature": "string",
        "condition": "string",
        "note": "string",
    },
)
