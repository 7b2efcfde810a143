"""Startup, recommendation and validation jobs, and the end-to-end pipelines that run them."""
