"""Word count jobs."""
