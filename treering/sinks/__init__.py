"""Writers for result tables, raw documents, reports and catalog entries."""
