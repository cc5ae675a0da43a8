"""Incremental jobs on Structured Streaming with durable checkpoints."""
