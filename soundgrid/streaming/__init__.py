"""Structured Streaming jobs over deliveries and uploads arriving as files."""
