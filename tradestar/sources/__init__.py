"""Readers and writers: stored tables, landed extracts, seeds, archives and the raw table."""
