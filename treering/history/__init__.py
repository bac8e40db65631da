"""Jobs that process run requests and version history: commit selection, ancestry, churn and renames."""
