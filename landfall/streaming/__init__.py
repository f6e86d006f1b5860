"""Structured Streaming jobs: load files on arrival and keep running results."""
