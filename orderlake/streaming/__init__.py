"""Structured Streaming jobs that retain late-arriving data and resume from checkpoints."""
