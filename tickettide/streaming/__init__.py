"""Structured Streaming jobs over the ticket command feed."""
