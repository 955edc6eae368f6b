"""Structured Streaming jobs. Each run resumes from its checkpoint, processes available data and stops."""
