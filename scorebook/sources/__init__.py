"""Readers for input tables, ZIP archives, whole log files and individual lines."""
