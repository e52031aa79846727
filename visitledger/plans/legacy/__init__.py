"""Migration rules for the legacy document store."""
