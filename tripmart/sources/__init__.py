"""Readers for upstream data with explicit schemas, and table storage."""
