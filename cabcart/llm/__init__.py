"""Prepare a text corpus for language model training: filter, deduplicate, score and encode.

Spark handles partitioning, joins and aggregation; each task processes whole Arrow batches with
NumPy. Nothing else in the library depends on this package.

All operators process text of any length without truncation, return empty output for empty input,
and read only the columns they reference. See each operator's docstring for how it handles nulls,
duplicates and ties.
"""
