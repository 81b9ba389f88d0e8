"""Training-data preparation: quality rules, near duplicates, mixing, packing, scans and scoring."""
