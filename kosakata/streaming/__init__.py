"""Structured Streaming jobs over the article and search-event topics, and helpers
to run them to completion with checkpoints."""
