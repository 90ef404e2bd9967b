"""Exports and reports published for BI tools."""
