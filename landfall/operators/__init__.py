"""Reusable DataFrame operators: loading, profiling, latest-row selection."""
