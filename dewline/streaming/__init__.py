"""Structured Streaming jobs: the collector, the consumer and the live views."""
