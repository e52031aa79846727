"""Patient reach, visit frequency and reporting lag metrics."""
