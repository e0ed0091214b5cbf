"""Sinks: delimited files, named tables, keyed tables and snapshots."""
