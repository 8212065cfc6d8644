"""Readers and sinks with declared schemas: log topics and exports, replies, ranking records."""
