"""Incremental loading of orders, files and corrections into persisted tables."""
