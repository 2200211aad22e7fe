"""Data quality checks to run on a feed before relying on its windowed results."""
