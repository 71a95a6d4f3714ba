"""Structured Streaming jobs that keep the stored pipeline current."""
