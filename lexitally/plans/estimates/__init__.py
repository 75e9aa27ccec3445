"""Fast estimates from summaries whose size is independent of the vocabulary size."""
