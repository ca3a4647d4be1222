"""Data sources and sinks: input files, stored tables, topics, databases and the search index."""
