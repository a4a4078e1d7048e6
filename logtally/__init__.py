"""Audit, privacy and traffic jobs for web request logs and shop access logs, on PySpark."""
