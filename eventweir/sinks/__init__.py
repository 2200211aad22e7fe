"""Sinks for Parquet directories, keyed tables, topics, hashes and search indexes.

Each service has an ``open_*`` factory that selects an implementation based on the target. A URL
points to the real service; any other target is a directory on shared storage that emulates the
service and can be read back.
"""
