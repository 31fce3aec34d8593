"""Fraud scoring, review sentiment, traffic counting and service monitoring as Spark jobs."""

__version__ = "0.1.0"
