"""Jobs that repair a dataset and report the resulting changes."""
