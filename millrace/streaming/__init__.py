"""Structured Streaming utilities: micro-batch jobs, incremental aggregates and monitoring."""
