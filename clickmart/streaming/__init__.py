"""Structured Streaming jobs over the live delivery feed."""
