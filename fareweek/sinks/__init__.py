"""Sinks: week-partitioned tables, the quarantine, an index store and bulk indexing requests."""
