"""Structured Streaming jobs that incrementally update tables as reviews and friend changes arrive."""
