"""Submission ingestion: id assignment, deduplication, validation and daily volume."""
