"""Batch jobs, organized by domain.

Each module provides two kinds of function. Transformations take and return DataFrames. Jobs take
``(spark, data_dir)``, read their inputs from that directory and return their result; jobs that write output
also take ``out_dir``.
"""
