"""Readers and writers: landed payloads, feeds, CSV exports and table sinks."""
