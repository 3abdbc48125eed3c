"""Readers: delivered tables, landed CSV lines, files on disk and JSON payloads."""
