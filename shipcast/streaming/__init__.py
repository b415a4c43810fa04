"""Structured Streaming jobs that keep the weekly panel and the run states current."""
