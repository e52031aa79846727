"""Schemas and readers for the input tables."""
