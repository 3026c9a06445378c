"""Operators that turn web pages, documents and embeddings into training data for language models.

They use the library's storage and join helpers. Nothing else in the library depends on them.
"""
