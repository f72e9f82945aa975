"""Data sources and sinks: tables, CSV exports, topics and scratch space."""
