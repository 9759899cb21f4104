"""Typed scans of the delivered source tables and table writers."""
