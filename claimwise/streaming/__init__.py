"""Structured Streaming jobs: topic drains and continuously updated results."""
