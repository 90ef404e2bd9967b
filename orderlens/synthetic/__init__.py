"""Reproducible synthetic orders with a known number of injected faults."""
