"""Integrity checks for double counting, collusion and unrecorded phone number changes."""
