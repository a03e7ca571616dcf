"""Declared-schema scans of the operational sources and table sinks."""
