"""Shop clickstream analytics: hot items, unique visitors, funnels and forecasts."""
