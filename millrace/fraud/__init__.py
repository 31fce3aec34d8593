"""Fraud scoring for account applications: model, rules, storage, dashboards and retraining."""
