"""Privacy compliance jobs and privacy-preserving log reports."""
