"""Scans, writers and the shared work folder."""
