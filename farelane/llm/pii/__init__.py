"""Detect and redact personally identifiable information (PII)."""
