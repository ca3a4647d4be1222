"""Batch recommendation jobs, each covering all postings or all users."""
