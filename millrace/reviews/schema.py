"""Review aspects, sentiment labels and input table schemas."""

from __future__ import annotations

from millrace.sources.datasets import Dataset
from millrace.sources.topics import MESSAGE_COLUMNS

# Review aspects, spelled as they appear in the results and the label file header.
ASPECTS = (
    "Price",
    "Shipping",
    "Outlook",
    "Quality",
    "Size",
    "Shop_Service",
    "General",
    "Others",
)

SENTIMENTS = ("positive", "neutral", "negative")

FIELDS = {"review": "string"}

MESSAGES = Dataset("review_messages", MESSAGE_COLUMNS)
LABELLED = Dataset(
    "labelled_reviews",
    {
        "review_id": "bigint",
        "review": "string",
        **{aspect.lower(): "int" for aspect in ASPECTS},
    },
)
REGISTRY = Dataset(
    "model_registry",
    {
        "model_id": "string",
        "path": "string",
        "created_at": "timestamp",
        "is_active": "boolean",
    },
)
METRICS = Dataset(
    "model_metrics",
    {
        "model_id": "string",
        "accuracy": "double",
        "f1_macro": "double",
        "created_at": "timestamp",
    },
)
