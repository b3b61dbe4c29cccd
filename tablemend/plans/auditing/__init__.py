"""Read-only audit jobs that detect and locate data quality issues in a dataset."""
