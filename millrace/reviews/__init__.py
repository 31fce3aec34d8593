"""Aspect-based review sentiment analysis: streaming inference, dashboards and nightly retraining."""
