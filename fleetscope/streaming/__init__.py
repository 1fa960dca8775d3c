"""Structured Streaming queries over the telemetry message feed."""
