"""Preparing text corpora for training language models: cleaning, deduplicating, mixing and tokenising.

Each module holds one operator. Its function takes DataFrames; the function
of (spark, root) beside it applies the operator to a table under ``root``.
"""
