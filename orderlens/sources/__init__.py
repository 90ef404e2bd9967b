"""Readers and writers for input tables, CSV files, exports and incrementally updated tables."""
