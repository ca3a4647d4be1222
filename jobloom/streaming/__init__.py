"""Structured Streaming jobs that process event messages.

By default a job processes all available data and stops, so a scheduler can run it periodically; with ``live`` it
runs continuously. In both modes it resumes from its checkpoint under ``out_dir``.
"""
