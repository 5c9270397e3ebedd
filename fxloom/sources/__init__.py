"""Scans of source tables and landing folders, and the sinks that store results."""
