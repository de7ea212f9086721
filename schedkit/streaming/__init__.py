"""Structured Streaming jobs over the crawl store."""
