"""Structured Streaming jobs that keep rollups and features current."""
