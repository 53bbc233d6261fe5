"""Aggregate counts and statistics, for a single site or pooled across sites."""
