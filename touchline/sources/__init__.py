"""Schemas, raw readers and sinks."""
