"""Windowed price statistics for item listings."""
