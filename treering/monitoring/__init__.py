"""Durations, stalls and throughput of analysis runs, computed from their progress events."""
