"""Readers and writers: the fact table, the feed's fetch log, presets and sinks."""
