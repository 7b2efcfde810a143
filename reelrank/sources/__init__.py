"""Readers and writers for input tables, raw files, and job outputs persisted between runs."""
