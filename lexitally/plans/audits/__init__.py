"""Audits of the count job's input and of the output from previous runs."""
