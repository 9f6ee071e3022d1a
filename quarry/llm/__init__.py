"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``*_job(spark, data_dir)`` that applies it to the named tables. The
operators read only the columns they name and return only those they
document, so other columns of their inputs never clash with their own.
"""
