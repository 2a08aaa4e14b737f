"""Batch hybrid search over a game catalog for a table of requests."""

EMBEDDING_DIM = 64
