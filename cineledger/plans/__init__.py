"""Batch jobs. Each composes sources and operators and defines its own failure policy."""
