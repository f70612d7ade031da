"""Schemas, readers and writers for the incident tables."""
