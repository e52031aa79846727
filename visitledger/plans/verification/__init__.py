"""Processing of patient phone survey answers and their linkage to reports."""
