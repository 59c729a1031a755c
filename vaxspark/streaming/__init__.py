"""Structured Streaming jobs over the registry's event and request streams."""
