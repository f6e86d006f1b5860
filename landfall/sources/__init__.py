"""Readers for landed inputs: line tables, text files and ZIP archives."""
