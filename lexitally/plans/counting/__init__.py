"""The count job's intermediate steps and partial aggregations, exposed as tables."""
