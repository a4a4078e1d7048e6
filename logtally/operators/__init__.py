"""DataFrame operators shared across jobs.

Logs can be heavily skewed by visitor, URI or file, so no operator here sends all rows for a key to
one task: rows are pre-aggregated before a shuffle, and ordered work is partitioned by time slice.
"""
