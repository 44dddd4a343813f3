"""Sinks: tables, CSV exports and HTML statements."""
