"""Typed registry tables: schemas, loading and versioned writes."""
