"""Structured Streaming jobs for bar deliveries and model scores."""
