"""Column expressions for text, paths, times and JSON."""
