"""Data quality audits for input records that the jobs drop, miss, parse incorrectly or double-count."""
