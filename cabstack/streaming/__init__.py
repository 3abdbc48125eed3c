"""Structured Streaming loaders over a landing folder of monthly files."""
