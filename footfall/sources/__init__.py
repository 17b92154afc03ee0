"""Readers and writers for external data: tables, feed responses, history files and lookups."""
