"""Operators for preparing text corpora, conversations and embeddings for language models.

Each module holds one operator with a general interface over DataFrames, and the query that
applies it to a folder of tables. Rows without an id cannot be referred to and are left out.
"""
