"""Reusable DataFrame operators: dedup, percentiles, joins, merges, versioning, data tests."""
