"""Structured Streaming jobs over tracking files arriving in a folder."""
