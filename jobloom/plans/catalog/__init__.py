"""Jobs that ingest postings into the flat catalog and load them into the search index."""
