"""Composite plans built from several operators (documents, SQL functions)."""
