"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` reads the
tables of a location, applies an operator with production parameters and returns a
compact result per document.
"""
