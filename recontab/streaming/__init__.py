"""Structured Streaming jobs over extract lines arriving in a landing folder."""
