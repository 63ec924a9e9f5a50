"""Operators that prepare text for training language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`. Extra columns, regardless
of name, are ignored, or passed through unchanged by the operators that return documents.
"""
