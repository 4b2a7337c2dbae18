"""Preparation of language-model training text: filtering, deduplication, mixing, encoding and search.

Every operator takes a DataFrame and the names of its columns, selects only
those, and returns a new DataFrame, so further columns of the input never
clash with the operator's own.
"""
