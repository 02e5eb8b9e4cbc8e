"""Structured Streaming jobs over the post feed and image payload lines."""
