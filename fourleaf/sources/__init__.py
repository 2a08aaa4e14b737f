"""Readers and writers. Writers append or require a new path; they never overwrite or delete existing data."""
