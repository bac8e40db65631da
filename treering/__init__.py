"""Code-health analytics on Spark: from version-control exports to metric tables, reports and dashboards."""

__version__ = "0.1.0"
