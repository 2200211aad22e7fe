"""Reusable DataFrame transformations that are independent of any particular feed.

Shared conventions: ``keys`` are column names, and null is a valid key value; ``time`` names a
TIMESTAMP column; ``seq`` is a unique arrival sequence number that breaks timestamp ties; durations
are ``timedelta`` values; windows are half-open and aligned to the epoch.
"""
