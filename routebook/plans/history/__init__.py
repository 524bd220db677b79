"""Worksheet history storage and trend analysis."""
