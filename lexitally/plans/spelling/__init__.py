"""Term normalization, spelling correction and spelling variant clustering."""
