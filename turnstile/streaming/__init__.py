"""Structured Streaming jobs over the live swipe feed."""
