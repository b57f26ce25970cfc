"""Readers and writers for the archive tables."""
