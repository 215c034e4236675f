"""Analytical plans over the landed tables: the adoption report, per-user
analytics, data-quality audits, approximate metrics and the order
propensity model."""
