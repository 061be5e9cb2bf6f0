"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns and ignores all other columns, regardless of
name. Unless documented otherwise, null text is treated as empty, text is never truncated, every
input row produces one output row even if its id is null or duplicated, and empty input produces an
empty result with the usual schema. Nothing else in the library depends on this package.
"""
