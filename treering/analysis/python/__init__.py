"""Analysis of Python sources."""
