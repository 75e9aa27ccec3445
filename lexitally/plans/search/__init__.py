"""Word and phrase search over a corpus, and retrieval of relevant files."""
