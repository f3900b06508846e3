"""Declared schemas, reading extracts and stored tables, loading, and JSON output."""
