"""Checkpointed, retry-safe streams: topic to table, raw landing, files as they land."""
