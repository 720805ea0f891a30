"""Readers of the download log, its text lines and the access-log topic."""
