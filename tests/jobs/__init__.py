"""Tests for job results, outputs and behaviour across restarts."""
