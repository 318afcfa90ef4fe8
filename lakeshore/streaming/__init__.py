"""Structured Streaming runners: checkpointed sources, per-batch sinks and keyed state."""
