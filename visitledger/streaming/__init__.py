"""Structured Streaming jobs that incrementally update tables from submissions, call events and survey pages."""
