"""Readers for source exports, working trees, parser output, progress logs and published tables."""
