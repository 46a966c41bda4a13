"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to the stored
tables. Nothing else in the library imports this package.
"""
