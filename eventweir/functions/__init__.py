"""Column expressions and user-defined SQL functions."""
