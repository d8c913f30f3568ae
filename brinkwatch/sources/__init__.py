"""Input table sources and result storage."""
