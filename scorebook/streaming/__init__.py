"""Structured Streaming jobs for incoming files and live feeds."""
