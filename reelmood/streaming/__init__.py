"""Structured Streaming jobs that incrementally update facts and aggregates as reviews arrive."""
