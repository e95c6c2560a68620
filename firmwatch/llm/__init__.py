"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Every operator processes texts without
truncation, treats null text as empty and returns an empty result for empty input. Extra columns are safe: operators
that add columns overwrite existing ones with the same name, and the rest return only their own output columns. Each
docstring describes how ties, duplicate rows and null ids are handled.

Nothing else in the library depends on this package.
"""
