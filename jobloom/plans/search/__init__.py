"""Batch search over a table of queries, and search quality evaluation."""
