"""Readers for tables, landed files, databases and message streams."""
