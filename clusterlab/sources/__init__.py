"""Readers and writers: catalogue tables, raw landing files, text and table sinks."""
