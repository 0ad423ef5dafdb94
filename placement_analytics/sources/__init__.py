"""Declared schemas, table readers and the feed's readers and writers."""
