"""Structured Streaming jobs for scoring, monitoring and incremental training."""
