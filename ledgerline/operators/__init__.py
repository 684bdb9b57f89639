"""Reusable table operators: each takes and returns a DataFrame."""
