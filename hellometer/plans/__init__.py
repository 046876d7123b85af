"""Idempotent batch jobs that read from the warehouse and write tables to an output directory."""
