"""Structured Streaming versions of cleaning and revenue aggregation."""
