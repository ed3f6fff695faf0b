"""Reusable relational operators: numbering, ranking, lookups, checks, sketches and models."""
