"""Reusable relational operators: surrogate keys, dimension lookups, SCD2, dedup, checks."""
