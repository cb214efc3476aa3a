"""Readers, writers and the extractors that parse fetched files and pages into records."""
