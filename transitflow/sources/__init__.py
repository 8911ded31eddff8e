"""Scans of stored tables and archived feed responses, always with a declared schema."""

from transitflow.sources.feed import landing_feed, read_feed
from transitflow.sources.tables import load_table, scan_table

__all__ = ["landing_feed", "load_table", "read_feed", "scan_table"]
