"""Site clicks per user in tumbling, hopping and session windows."""
