"""Models trained on metric tables, change history and progress events."""
