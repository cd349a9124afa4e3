"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function from DataFrames to a
DataFrame, and a query function ``(spark, root)`` that applies it to the
tables ``<root>/documents.parquet`` or ``<root>/conversations.parquet``.
Nothing else in the library imports this subpackage.
"""
