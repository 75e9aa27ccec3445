"""Idempotent jobs that update stored tables as text arrives or changes."""
