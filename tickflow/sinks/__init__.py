"""Sinks: topics, document tables, CSV batch archives and the console."""
