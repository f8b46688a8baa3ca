"""Structured Streaming jobs over the update feed and the delivery folder."""
