"""Shared test utilities: synthetic tables, pure-Python reference jobs and comparison helpers."""
