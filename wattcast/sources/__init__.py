"""Readers and writers for the raw feeds and exports."""
