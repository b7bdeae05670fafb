"""Operators that turn a raw document corpus into training data.

Each module holds one operator: it takes a DataFrame of documents (or vectors)
and returns a DataFrame, and reads only the columns it is told to, so further
columns of the input never clash with its own.  ``queries`` applies the
operators to whole tables.
"""
