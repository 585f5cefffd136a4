"""Structured Streaming jobs over the booking feed and metric samples."""
