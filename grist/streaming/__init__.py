"""Structured Streaming jobs that keep results current while input arrives."""
