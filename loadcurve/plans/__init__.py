"""Composed jobs: batch ingest and the reports and reads built on it."""
