"""Jobs that fix issues the data quality checks cannot detect: spellings, dates and duplicates."""
