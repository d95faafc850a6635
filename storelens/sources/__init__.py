"""Readers and writers of raw and published tables."""
