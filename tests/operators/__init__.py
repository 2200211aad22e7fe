"""Tests for the reusable operators, mostly against brute-force reference implementations."""
