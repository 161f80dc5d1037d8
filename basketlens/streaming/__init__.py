"""Structured Streaming jobs that keep the stage tables current."""
