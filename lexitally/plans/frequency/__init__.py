"""Word frequency reports: overall, per letter, per source and over time."""
