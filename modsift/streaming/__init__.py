"""Structured Streaming jobs that update datasets, scores and monitors as files arrive."""
