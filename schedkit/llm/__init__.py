"""Operators that turn a crawl's documents into training data for language models."""
