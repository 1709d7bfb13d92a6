"""Credit-book jobs."""
