"""Readers for landed data: topic messages, API responses, CSV lines, the
search index export and the time-series write log."""
