"""Scans of the input tables and raw exports, and the table and JSON sinks."""
