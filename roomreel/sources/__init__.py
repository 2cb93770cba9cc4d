"""Readers for the stored tables and the raw JSON intake files."""
