"""Structured Streaming forms of the alert jobs, with state kept per device
across micro-batches and restarts."""
