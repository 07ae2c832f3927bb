"""Structured Streaming jobs: refreshing the live forecast as files land, and
answering the outlook request log as it streams in."""
