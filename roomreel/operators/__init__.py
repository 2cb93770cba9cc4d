"""Reusable DataFrame operators shared by the reports, loaders and streams."""
