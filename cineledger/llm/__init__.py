"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, tokenizing, packing.

Nothing else in the library imports this subpackage.
"""
