"""Readers and writers for landing tables, the raw cache, the store, CSV exports and databases."""
