"""Preparation of text corpora and embeddings for training language models.

Each module holds one operator on DataFrames; `queries` applies them to stored tables.
"""
