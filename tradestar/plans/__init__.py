"""Composed models and reports: the star schema, the pipeline flows and the trade reports."""
