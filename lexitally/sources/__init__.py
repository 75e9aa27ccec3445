"""Readers and writers for text directories, count files, stored tables and the shared workspace."""
