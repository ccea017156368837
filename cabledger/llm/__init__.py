"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as an empty
string, and invalid UTF-8 bytes as replacement characters. Row-wise operators add columns to the
corpus, overwriting any with the same name; other operators return a separate table.
"""
