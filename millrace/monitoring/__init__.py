"""Service monitoring: metric panels, alert rules, container logs and topic audits."""
