"""Exports and stored tables. Writes are atomic and never remove earlier data."""
