"""Scans: the monitoring tables and plan files."""
