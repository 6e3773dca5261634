"""Structured Streaming jobs: inputs that arrive over time, with checkpoints and idempotent sinks."""
