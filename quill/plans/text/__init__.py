"""Title and category text jobs."""
