"""Data quality checks on the audit's input: malformed lines, header drift, duplicates and gaps."""
