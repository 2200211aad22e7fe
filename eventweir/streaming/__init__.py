"""Structured Streaming support: job execution, state management and replay of stored feeds."""
