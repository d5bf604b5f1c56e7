"""Operators for preparing language-model training data: search, deduplication, mixing, filtering and formatting.

Nothing else in the library imports this package.
"""
