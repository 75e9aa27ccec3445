"""Corpus profiling reports by file, folder and source."""
