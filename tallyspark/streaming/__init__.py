"""Structured Streaming jobs over the weekly export."""
