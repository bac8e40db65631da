"""Static analysis of snapshots: file, method and class metrics and their underlying dependencies."""
