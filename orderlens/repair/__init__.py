"""Remediation steps that implement the audit's recommendations."""
