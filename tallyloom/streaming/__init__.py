"""Structured Streaming jobs that incrementally update a stored result and resume from their checkpoints."""
