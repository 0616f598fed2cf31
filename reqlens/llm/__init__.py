"""Preparing text for language-model training: deduplication, filtering, tokenising, packing.

Each module holds one operator, a function from DataFrame to DataFrame with its own
parameters; ``jobs`` applies them to the tables of a folder. Nothing else in the library
imports this package.
"""
