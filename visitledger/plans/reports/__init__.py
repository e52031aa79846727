"""Reports enriched with worker attribution and flags, the shared input to pay, calls and verification."""
