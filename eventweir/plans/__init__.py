"""Helpers for tuning Spark execution plans and partitioning. None of them affects results."""
