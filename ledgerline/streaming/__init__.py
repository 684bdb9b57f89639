"""Structured Streaming jobs: incremental keyed tables and stateful de-duplication."""
