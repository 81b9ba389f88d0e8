"""Reusable DataFrame operators: as-of join, densify, split, search, vote, TF-IDF, scoring."""
