"""Readers, feed parsing and file-system helpers."""
