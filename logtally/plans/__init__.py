"""The two audits, the jobs that run them on landed files, and their output tables."""
