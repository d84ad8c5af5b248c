"""Structured Streaming applications: checkpointed state, replay-safe sinks."""
