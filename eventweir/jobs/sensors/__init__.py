"""Warehouse temperature sensor jobs: statistics, alerts and exports to external systems."""
