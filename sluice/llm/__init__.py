"""Preparing text corpora for language models: cleaning, deduplication, scoring and tokenising.

Each module holds one operator on DataFrames; ``queries`` runs them on a
folder of tables. Nothing outside this package imports it.
"""
