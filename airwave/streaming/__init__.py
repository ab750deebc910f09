"""Structured Streaming jobs: guide pages and rated airings as they arrive."""
