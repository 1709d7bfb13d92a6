"""Review jobs."""
