"""Saved queries, dashboard datasets and audits over the published result tables."""
