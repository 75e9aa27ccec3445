"""Word co-occurrence reports: n-grams, windowed associations and frequent itemsets."""
