"""Web traffic analytics: request ingestion, hot pages with late data handling, and visits."""
