"""Structured Streaming versions of the metering and viewing jobs, with watermarks, checkpointed
state and restart without loss or double counting."""
