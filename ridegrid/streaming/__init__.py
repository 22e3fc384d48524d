"""Structured Streaming jobs over ride topics."""
