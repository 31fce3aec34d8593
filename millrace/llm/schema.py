"""Table schemas for a text corpus."""

from __future__ import annotations

from millrace.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Dataset("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Dataset("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Dataset("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Dataset(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
