"""Graph algorithms. Each uses a single strategy regardless of the size or number of graphs."""
