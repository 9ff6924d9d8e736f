"""Structured Streaming jobs that keep per-key state current as rows land."""
