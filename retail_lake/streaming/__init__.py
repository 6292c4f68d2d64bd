"""Structured Streaming jobs: windowed stock flow, the declarative sales flow, topic ingestion."""
