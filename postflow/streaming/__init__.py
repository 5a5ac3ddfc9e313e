"""Structured Streaming jobs over arriving posts, reactions and feed responses."""
