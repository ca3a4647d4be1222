"""Models trained on the job board's own data: user segments, posting popularity and text embeddings."""
