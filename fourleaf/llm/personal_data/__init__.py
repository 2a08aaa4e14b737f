"""Detect and redact personal data (PII) using only DataFrame functions. See `detection` for the entry points."""
