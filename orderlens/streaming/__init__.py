"""Structured Streaming jobs that incrementally update the audit and the sales view."""
