"""Structured Streaming jobs that consume the player feed."""
