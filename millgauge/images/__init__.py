"""Per-image processing helpers that run inside Spark tasks."""
