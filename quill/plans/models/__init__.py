"""Model jobs."""
