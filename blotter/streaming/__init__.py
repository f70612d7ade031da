"""Structured Streaming jobs over an arriving incident extract."""
