"""Data sources. All schemas are declared explicitly; none are inferred."""
