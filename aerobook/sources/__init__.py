"""Readers and writers: delimited text loaders, table layouts and snapshots."""
