"""Scans of the event export and the job log with declared schemas."""
