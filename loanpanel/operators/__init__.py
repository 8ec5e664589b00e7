"""Validation, derived fields, per-loan aggregates, feed checks and analytics."""
