"""Batch inference jobs that use external models. No model is bundled; each job documents its fallback behavior."""
